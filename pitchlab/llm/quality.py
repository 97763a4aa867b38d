"""Filter documents by rules whose reliability is estimated from their agreement."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.llm.expressions import count_of, let, words_of
from pitchlab.llm.storage import stored

SYMBOLS = "#*$%&|<>"
#: Letters between white space, with a punctuation mark at most.
PLAIN_WORD = r"(?<!\S)\p{L}[\p{L}'-]*+[.,;:]?(?!\S)"
LEAST_WORDS = 50
MOST_REPEATED = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts", "n_plain")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs twice or more in the same text.

    Windows are sorted by hash, so equal ones are neighbours; the places of those
    are sorted again, and each adds the words that the one before does not cover.
    """

    def windows(words: Column) -> Column:
        codes = F.transform(words, lambda word: F.xxhash64(word))
        return let(codes, lambda c: F.transform(
            F.sequence(F.lit(0), F.size(c) - 3),
            lambda i: F.struct(F.xxhash64(F.get(c, i), F.get(c, i + 1), F.get(c, i + 2)).alias("h"), i.alias("i")),
        ))

    def twice(found: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(found, i)["h"] == x["h"], F.lit(False))

        return F.transform(F.filter(found, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    found = let(F.sort_array(windows(words)), lambda s: F.sort_array(twice(s)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(found, covered))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules judge; a null text has no words, lines or symbols."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate(body, " \t\n\x0b\f\r", "")),
        "n_symbols": count_of(body, SYMBOLS),
        "n_dup_lines": let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_capitals": F.regexp_count(body, F.lit(r"\p{Lu}{3}")),
        "n_shouts": count_of(body, "!?"),
        "n_plain": F.regexp_count(body, F.lit(PLAIN_WORD)),
    }
    own = docs.select([name for name in docs.columns if name not in counts])
    return own.withColumn("_words", words_of(body)).withColumns({name: value.cast("long") for name, value in counts.items()}).drop("_words")


#: Per rule, the column it counts, and the shares of the words at which it votes for bad and for good.
RULES = {
    "symbols": ("n_symbols", 0.15, 0.05),
    "repeats": ("n_repeat_words", 0.3, 0.15),
    "lines": ("n_dup_lines", 0.05, 0.02),
    "capitals": ("n_capitals", 0.25, 0.1),
    "shouts": ("n_shouts", 0.4, 0.2),
    "plain": ("n_plain", 0.6, 0.7),
}


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 for good, -1 for bad, 0 if it abstains because the text is in between."""
    words = F.greatest("n_words", F.lit(1))
    found = {}
    for name, (column, bad, good) in RULES.items():
        share = F.col(column) / words
        is_bad, is_good = (share >= bad, share <= good) if bad > good else (share <= bad, share >= good)
        found[name] = F.when(is_bad, -1).when(is_good, 1).otherwise(0)
    return found


def rule_accuracies(patterns: Mapping[tuple[int, ...], int], rounds: int = 200) -> tuple[list[float], list[float], float]:
    """How often each rule is right about bad documents, how often about good ones, and the share of good ones.

    ``patterns`` counts documents by the votes they got. Expectation-maximisation:
    documents get a probability of being good from the rules' accuracies, and the
    accuracies are how often each rule then agrees. The start is that four in five
    documents are good, that rules rarely fault those, and that each finds only some of
    the faults; it counts as much as four documents. A rule that votes against the others
    loses its weight, but never counts against its own vote.
    """
    count = len(next(iter(patterns), ()))
    bad, good, share = [0.4] * count, [0.9] * count, 0.8
    for _ in range(rounds):
        on_bad, on_good = [[1.6, 4.0] for _ in range(count)], [[3.6, 4.0] for _ in range(count)]
        kept, total = 3.2, 4.0
        for pattern, docs in patterns.items():
            odds = math.log(share / (1 - share)) + sum(weight(v, b, g) for v, b, g in zip(pattern, bad, good, strict=True))
            chance = 1 / (1 + math.exp(-odds))
            kept, total = kept + docs * chance, total + docs
            for vote, of_bad, of_good in zip(pattern, on_bad, on_good, strict=True):
                if vote:
                    of_bad[0] += docs * (1 - chance) * (vote < 0)
                    of_bad[1] += docs * (1 - chance)
                    of_good[0] += docs * chance * (vote > 0)
                    of_good[1] += docs * chance
        good = [right / voted for right, voted in on_good]
        bad = [max(right / voted, 1 - g) for (right, voted), g in zip(on_bad, good, strict=True)]
        share = kept / total
    return bad, good, share


def weight(vote: int, bad: float, good: float) -> float:
    """What a vote adds to the log-odds of a good document."""
    return math.log(good / (1 - bad)) if vote > 0 else math.log((1 - good) / bad) if vote < 0 else 0.0


def judged(known: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measured documents with ``base_failed``, ``quality`` (probability of being good) and ``kept``.

    ``known`` is what ``measured`` returns, with or without the text.

    A document with too few words or mostly repeated ones fails at once. For the
    rest, rules vote or abstain, and the votes count by the accuracy that all
    documents' votes give each rule: several sound rules outvote a doubtful one.
    Null and empty texts fail; repeated rows are judged alike. Columns with the
    names of the added ones are replaced.
    """
    rules = votes()
    counted = known.groupBy(*[vote.alias(name) for name, vote in rules.items()]).count().collect()
    patterns = {tuple(row[name] for name in rules): row["count"] for row in counted}
    bads, goods, share = rule_accuracies(patterns)
    odds = F.lit(math.log(share / (1 - share)))
    for vote, bad, good in zip(rules.values(), bads, goods, strict=False):
        odds += F.when(vote > 0, weight(1, bad, good)).when(vote < 0, weight(-1, bad, good)).otherwise(0.0)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return known.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that the rules reject. Rows are stored with their measures once, for they are needed twice."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_text"))
    return judged(stored(measured(rows, "_text").drop("_text"))).where("kept").select("_row.*")


def document_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's measures and whether the rules keep it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return judged(stored(measured(docs).drop("text"))).select("doc_id", *MEASURES[:5], "base_failed", "kept", "quality")
