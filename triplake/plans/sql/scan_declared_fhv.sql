SELECT dispatching_base_num, pickup_datetime, dropOff_datetime, CAST(PULocationID AS BIGINT) AS PULocationID,
       CAST(DOLocationID AS BIGINT) AS DOLocationID, CAST(SR_Flag AS BIGINT) AS SR_Flag, Affiliated_base_number,
       CAST(NULL AS VARCHAR) AS _rescued_data
FROM fhv_trips
