"""Finds secrets in whole texts: known forms, and runs of characters too random to be words.

Known forms are key assignments, access keys and long hexadecimal strings. Beyond these, each run of
characters of one class (hexadecimal, Base64) is a candidate. A window slides over it; counts of the
characters inside are updated by the one that enters and the one that leaves, and with them the
window's Shannon entropy. A candidate counts when its best window reaches the class's threshold and
the allow-list doesn't match it.

Twenty characters of a random string reach fewer bits the smaller its alphabet, and some names reach as
many. So runs that look unlike names need only what nearly all random strings of their alphabet reach:
letters of one case with digits, and letters of both cases with digits that alternate often.

Spans are code points, end exclusive, in order of start and then kind. Spans inside one of a known
form are not reported twice. Null and empty texts have none. Only Spark expressions are used, so rows
never leave the JVM and other columns are untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Known forms: pattern, the group whose length counts, and its least length.
FORMS = {
    "assign": ("(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
WINDOW = 20
#: Character classes: their characters, a pattern for runs of at least a window, and least bits a character.
CLASSES = {
    "random_hex": ("0123456789abcdef", "(?<![0-9A-Fa-f])[0-9A-Fa-f]{20,}", 3.0),
    "random_base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-",
                      "(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}", 4.0),
}
#: Base64 runs that need fewer bits: a pattern for the run, the least share of places where upper case, lower
#: case and other characters change, and least bits, which 99% of such random strings of 20 characters reach.
UNLIKE_NAMES = [
    ("^(?=.*[0-9])((?=.*[G-Z])[A-Z0-9]+|(?=.*[g-z])[a-z0-9]+)=*$", 0.0, 3.4),
    ("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 0.4, 3.65),
]
CHANGE = "(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[^A-Za-z])[A-Za-z]"
#: Placeholders and plain sequences, which are no secrets.
ALLOWED = "(?i)example|placeholder|dummy|changeme|xxxxx|01234567|12345678|abcdefgh"
SPAN = "array<struct<kind: string, start: int, end: int>>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out only once, also where ``use`` needs it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def found(text: Column, kind: str, pattern: str, counts) -> Column:
    """Spans of the pattern's matches, leftmost first, for which ``counts`` holds."""
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.arrays_zip(F.transform(between, F.length).alias("gap"), matches.alias("match"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        more = F.when(counts(part["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    spans = F.aggregate(F.filter(parts, lambda p: p["match"].isNotNull()), begin, step, lambda s: s["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPAN))


def best_entropy(run: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of the run's windows."""
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    numbers = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    moves = once(numbers, lambda known: F.transform(known, lambda n, i: F.struct(
        n.alias("enters"), F.when(i >= window, F.get(known, i - window)).otherwise(-1).alias("leaves"),
        (i >= window - 1).alias("full"))))
    begin = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0.0).alias("best"))

    def step(state: Column, move: Column) -> Column:
        more = F.get(state["counts"], move["enters"])
        less = F.coalesce(F.get(state["counts"], move["leaves"]), F.lit(0))
        change = (weight(more + 1) - weight(more)) - (weight(less) - weight(less - 1))
        total = state["sum"] + F.when(move["enters"] == move["leaves"], 0.0).otherwise(change)
        counts = F.transform(state["counts"], lambda n, i: n + (i == move["enters"]).cast("int")
                             - (i == move["leaves"]).cast("int"))
        entropy = F.when(move["full"], F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(state["best"], entropy).alias("best"))

    return F.aggregate(moves, begin, step, lambda s: s["best"])


def least_bits(run: Column, kind: str) -> Column:
    """Bits a character that a run of the class needs to count as random."""
    bits = F.lit(CLASSES[kind][2])
    if kind == "random_base64":
        changes = F.regexp_count(run, F.lit(CHANGE)) / (F.length(run) - 1)
        bits = F.coalesce(*(F.when(F.rlike(run, F.lit(pattern)) & (changes >= share), fewer)
                            for pattern, share, fewer in UNLIKE_NAMES), bits)
    return bits


def secret_spans(text: Column, allowed: str = ALLOWED) -> Column:
    """All spans of a text, those of known forms and the random runs outside them."""
    known = F.concat(*(found(text, kind, pattern, lambda match, g=group, p=pattern, n=least: F.length(
        F.regexp_extract(match, p, g)) >= n) for kind, (pattern, group, least) in FORMS.items()))
    random = F.concat(*(found(text, kind, pattern, lambda match, k=kind, a=alphabet: ~F.rlike(match, F.lit(allowed))
                              & (best_entropy(match, a) >= least_bits(match, k)))
                        for kind, (alphabet, pattern, _) in CLASSES.items()))
    within = lambda r, k: (k["start"] <= r["start"]) & (r["end"] <= k["end"])
    spans = once(known, lambda ks: F.concat(ks, F.filter(random, lambda r: ~F.exists(ks, lambda k: within(r, k)))))
    order = F.array(*map(F.lit, [*FORMS, *CLASSES]))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s.alias("span")))
    return F.coalesce(F.transform(F.array_sort(keyed), lambda s: s["span"]), F.array().cast(SPAN))


def spelled(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each span, or overlapping spans together, replaced by the mask."""
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], kept, F.lit(mask))).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)
