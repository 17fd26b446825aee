"""Quality rules over whole texts, evaluated as a short-circuit cascade.

Cost and rejection rate of each rule are measured on a sample; the rules are then
tried in the order of rejections per second, and a text meets only the rules up to
its first failure.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import stored

SPACE = " \t\n\x0b\f\r"
SPACES = r"[ \t-\r]+"


def default_rules(text: str = "text") -> dict[str, Column]:
    """Reasons to reject a text, as conditions on the text alone."""
    chars = F.length(text)
    return {
        "mostly signs": F.regexp_count(text, F.lit(r"[#*$%&|<>]")) * 5 > chars,
        "few letters": F.regexp_count(text, F.lit(r"\p{L}")) * 2 < chars - F.regexp_count(text, F.lit(r"[ \t-\r]")),
        "one character over and over": F.col(text).rlike(r"([^ \t-\r])\1{49}"),
        "huge words": F.col(text).rlike(r"[^ \t-\r]{1000}"),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = 5000, repeats: int = 3) -> list[str]:
    """Rule names by rejections per second on about ``sample_rows`` random texts, best first.

    Each rule runs once untimed.  Its cost is its fastest of ``repeats`` runs, taken in turns with the
    others, less that of a query without a rule.
    """
    rows = docs.count()
    sample = stored(docs.sample(min(1.0, sample_rows / max(rows, 1)), seed=7))
    hits, seconds = {}, defaultdict(list)
    for turn in range(repeats + 1):
        for name, rejects in {None: F.length("text") < 0, **rules}.items():
            start = time.perf_counter()
            hits[name] = sample.agg(F.count(F.when(rejects, 1))).first()[0]
            if turn:
                seconds[name].append(time.perf_counter() - start)
    least = min(seconds[None])
    value = {name: hits[name] / max(min(seconds[name]) - least, 0.001) for name in rules}
    return sorted(rules, key=lambda name: (-value[name], name))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 5) -> DataFrame:
    """``doc_id, text`` and counts of each text; null texts count as empty.

    Words are runs of other than ASCII white space.  ``word_chars``: characters in
    words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that
    equal an earlier line; ``n_repeat_words``: words in a run of ``window`` words that the text holds
    more than once.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    core = F.btrim("text", F.lit(SPACE))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    counted = text.select(
        "doc_id", "text", F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, SPACES, -1)).alias("words"),
        (F.length("text") - F.regexp_count("text", F.lit(r"[ \t-\r]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("lines"))
    hashed = counted.select("doc_id", "text", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
                            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    grams = F.col("hashes")
    for k in range(1, window):  # the hash of k words and that of the next word make one of k + 1
        grams = F.zip_with(F.slice(grams, 1, F.greatest(F.size("hashes") - k, F.lit(0))),
                           F.slice("hashes", k + 1, F.greatest(F.size("hashes") - k, F.lit(0))), lambda a, b: F.xxhash64(a, b))
    runs = hashed.withColumn("grams", grams).drop("hashes")
    repeats = F.when(F.size(F.array_distinct("grams")) == F.size("grams"), F.lit(0)).otherwise(_covered("grams", window))
    return runs.withColumn("n_repeat_words", repeats.cast("long")).drop("grams")


def _covered(grams: str, window: int) -> Column:
    """Words covered by the windows whose hash occurs more than once."""
    placed = F.sort_array(F.transform(grams, lambda gram, place: F.struct(gram.alias("gram"), place.alias("place"))))
    rest = F.size(grams)
    neighbours = F.zip_with(placed, F.slice(placed, 2, rest), lambda a, b: F.when(
        a["gram"] == b["gram"], F.array(a["place"], b["place"])).otherwise(F.array().cast("array<int>")))
    places = F.sort_array(F.array_distinct(F.flatten(neighbours)))
    steps = F.zip_with(places, F.slice(places, 2, rest), lambda a, b: F.least(F.lit(window), b - a))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rules: dict[str, Column] | None = None, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Counts of ``text_statistics``, ``base_failed``, ``failed_rule`` and ``kept`` for every text.

    A text fails at once if it has fewer than ``min_words`` words or more than ``max_repeat_percent``
    of them repeat; otherwise it meets the cascade of ``rules``, conditions on a column ``text``.
    ``failed_rule`` names one reason and is null for kept texts and for those that failed at once.
    Null ids and repeated rows are judged like others.
    """
    rules = default_rules() if rules is None else rules
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = order_rules(text, rules)
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    cascade = F.when(F.col("base_failed"), F.lit(None).cast("string"))
    for name in order:
        cascade = cascade.when(rules[name], F.lit(name))
    return (text_statistics(text).withColumn("base_failed", base).withColumn("failed_rule", cascade)
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull()).drop("text"))
