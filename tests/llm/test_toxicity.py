import os
import random

from pyspark.sql import functions as F

from triplake.llm.queries import score_toxicity
from triplake.llm.toxicity import EDITS, Lexicon, fit_toxicity, toxicity


def distance(a, b):
    """Fewest letters to add, drop or change between ``a`` and each beginning of ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row


def test_lexicon_finds_the_terms_that_comparing_with_each_finds():
    rng = random.Random(2)
    word = lambda most: "".join(rng.choices("abc", k=rng.randint(1, most)))
    for _ in range(40):
        terms = sorted({word(11) + rng.choice(["", "*"]) for _ in range(12)})
        lexicon = Lexicon(terms, most_states=200)
        for text in [word(13) for _ in range(150)] + [""]:
            expected = {}
            for number, term in enumerate(terms):
                stem = term.rstrip("*")
                row = distance(stem, text)
                edits = min(row) if term != stem else row[-1]
                if edits <= sum(len(stem) >= least for least in EDITS) and text:
                    expected[number] = edits
            assert lexicon.find(text) == expected, (terms, text)


def test_misspelled_terms_count_and_quoted_ones_count_less(spark):
    rng = random.Random(4)  # invented texts; "blockhead" and "numbskull" are their only abuse
    plain = lambda: " ".join("".join(rng.choices("aeimnrst", k=rng.randint(2, 7))) for _ in range(30))
    rows = [(i, f"{plain()} {rng.choice(['blockhead', 'numbskull'])} {plain()}" if i % 4 == 0 else plain(), int(i % 4 == 0))
            for i in range(400)] + [(None, "blockhead", 0), (1000, None, None), (1001, "blockhead", 7)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int").withColumn("key", F.lit("x"))
    model = fit_toxicity(table.drop("toxic"), table.drop("text"))
    assert model.terms == ["blockhead", "numbskull"] or model.terms == ["numbskull", "blockhead"]
    texts = ["you blockhead", "you blokhead!", "he wrote the word \"blockhead\" here", "quite harmless", "", None, "you blockhead", "harmless " * 200_000 + "Blockhead"]
    scored = (spark.createDataFrame(list(enumerate(texts)), "id int, text string")
              .select("id", toxicity(F.col("text"), model).alias("score")).orderBy("id").collect())
    direct, misspelled, quoted, harmless, empty, null, again, long = (row["score"] for row in scored)
    assert direct > 0.5 and misspelled > 0.5 and direct == again == long
    assert harmless == empty == null < quoted < 0.5


def test_tables_without_labels_or_toxic_texts_give_one_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "more text")], "doc_id int, text string")
    for labels in ([], [(1, 0), (2, 0)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id int, toxic int"))
        scores = [r["score"] for r in docs.select(toxicity(F.col("text"), model).alias("score")).collect()]
        assert model.terms == [] and scores[0] == scores[1] <= 0.5


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = score_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in rows}
    assert counts[1, 1] > 0.85 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) < 0.01 * counts[0, 0]
