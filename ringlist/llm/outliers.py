"""Documents whose text statistics stand out, by robust distance from their like.

Statistics of each whole text are transformed to rather even scales. For each language and
source the minimum covariance determinant estimates what is usual: mean and covariance come from
those three quarters of documents whose covariance has the smallest determinant, so junk can't
shift them. Several first guesses are concentrated on the documents closest to them; the one with
the smallest determinant goes on until no step lowers it. A document too far off by Mahalanobis
distance is rejected. A group too small to tell what is usual is judged by all documents of its
language, or by all there are.

Everything runs as DataFrame expressions; groups are only ever aggregated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlist.sources.tables import read_table
from ringlist.sources.workspace import run_folder, stage

WHITE = " \t\n\x0b\f\r"
WINDOW = 8          # words of a passage that may be repeated
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of words in repeated passages
CORE = 0.75         # share of a group that estimates it
LEAST_GROUP = 20    # documents that can estimate their group: five for each measure
FIRST_STEPS = 2     # concentration steps of every first guess
LEAST_FALL = 0.01   # of the determinant's logarithm, for which another step is worth taking
QUARTILES = 1.349   # distance of a normal distribution's quartiles in standard deviations
MEDIAN = 3.357      # of the chi-squared distribution with four degrees of freedom
FARTHEST = 40.0     # squared distance; a normal document passes it once in 20 million
EVERYTHING = "all"
# Standard deviations below which differences in a measure don't matter.
TOLERANCE = {"word_length": 0.06, "symbols": 0.25, "repeated_lines": 0.25, "repeated_words": 0.06}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text."""
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: F.btrim(line, F.lit(WHITE)) != ""
    docs = docs.withColumns({
        "words": F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
        "lines": F.filter(F.split(text, "\n"), has_word),
        "word_chars": F.char_length(F.translate(text, WHITE, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long")})
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"), "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "words": F.transform("words", lambda w: F.xxhash64(w))})
    at = lambda i: [F.get("words", i + k) for k in range(WINDOW)]
    docs = docs.withColumn("windows", F.when(F.col("n_words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.greatest(F.col("n_words").cast("int") - WINDOW, F.lit(0))), lambda i: F.xxhash64(*at(i)))))
    docs = docs.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: F.coalesce(x["h"] == F.get("windows", i)["h"], F.lit(False))
    docs = docs.withColumn("windows", F.array_sort(F.transform(F.filter("windows", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
    # Of words in overlapping windows, count each once.
    covered = F.aggregate("windows", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                          lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("words", "lines", "windows")


def _measures() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log(1 + F.col("word_chars") / words), "symbols": F.log(1 + 20 * F.col("n_symbols") / words),
            "repeated_lines": F.log(1 + 20 * F.col("n_dup_lines") / words), "repeated_words": F.col("n_repeat_words") / words}


NAMES = list(TOLERANCE)
PAIRS = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[: i + 1]]


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution in the covariance's Cholesky factor."""
    solved: dict[str, Column] = {}
    for i, a in enumerate(NAMES):
        rest = reduce(lambda x, b: x - F.col(f"l_{a}_{b}") * solved[b], NAMES[:i], F.col(a) - F.col(f"m_{a}"))
        solved[a] = rest / F.col(f"l_{a}_{a}")
    return reduce(lambda x, y: x + y, [x * x for x in solved.values()]) / F.col("scale")


def _estimate(core: DataFrame) -> DataFrame:
    """Mean, Cholesky factor of the covariance and logarithm of its determinant, of each kind and first guess."""
    moments = core.groupBy("kind", "guess").agg(*[F.avg(a).alias(f"m_{a}") for a in NAMES], *[F.covar_pop(a, b).alias(f"l_{a}_{b}") for a, b in PAIRS])
    moments = moments.withColumns({f"l_{a}_{a}": F.col(f"l_{a}_{a}") + TOLERANCE[a] ** 2 for a in NAMES})
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES[: i + 1]):
            rest = reduce(lambda x, c: x - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}"), NAMES[:j], F.col(f"l_{a}_{b}"))
            moments = moments.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if a == b else rest / F.col(f"l_{b}_{b}"))
    determinant = 2 * reduce(lambda x, y: x + y, [F.log(f"l_{a}_{a}") for a in NAMES])
    return moments.withColumns({"scale": F.lit(1.0), "determinant": determinant})


def _guesses(rows: DataFrame) -> DataFrame:
    """First guesses of each kind: around the medians as wide as the tolerances, or as the quartiles
    lie apart, and the plain mean and covariance."""
    quartiles = rows.groupBy("kind").agg(*[F.percentile_approx(a, [0.25, 0.5, 0.75]).alias(a) for a in NAMES])

    def around_medians(guess: str, width: dict[str, Column]) -> DataFrame:
        return quartiles.select("kind", F.lit(guess).alias("guess"), *[F.get(a, F.lit(1)).alias(f"m_{a}") for a in NAMES],
                                *[(width[a] if a == b else F.lit(0.0)).alias(f"l_{a}_{b}") for a, b in PAIRS],
                                F.lit(1.0).alias("scale"), F.lit(0.0).alias("determinant"))

    apart = {a: (F.get(a, F.lit(2)) - F.get(a, F.lit(0))) / QUARTILES for a in NAMES}
    narrow = around_medians("tolerances", {a: F.lit(TOLERANCE[a]) for a in NAMES})
    wide = around_medians("quartiles", {a: F.sqrt(apart[a] * apart[a] + TOLERANCE[a] ** 2) for a in NAMES})
    return narrow.unionByName(wide).unionByName(_estimate(rows.withColumn("guess", F.lit("moments"))))


def _concentrated(rows: DataFrame, found: DataFrame, folder: str) -> DataFrame:
    """Estimates from those rows of each kind that lie closest by the estimates ``found``."""
    near = rows.join(found, "kind").withColumn("distance", _distance())
    # Written first, its size tells Spark to join without dealing large groups to single tasks.
    reach = stage(near.groupBy("kind", "guess").agg(F.percentile_approx("distance", CORE).alias("reach")), f"{folder}-reach")
    return stage(_estimate(near.join(reach, ["kind", "guess"]).filter("distance <= reach").select("kind", "guess", *NAMES)), folder)


def _smallest(found: DataFrame) -> DataFrame:
    """Of each kind's estimates the one with the smallest determinant."""
    others = [c for c in found.columns if c not in ("kind", "determinant")]
    return found.groupBy("kind").agg(F.min(F.struct("determinant", *others)).alias("best")).select("kind", "best.*")


def usual(rows: DataFrame, folder: str) -> DataFrame:
    """The estimates of each kind of document, from rows with a kind and the measures."""
    found = stage(_guesses(rows), f"{folder}/guesses")
    for turn in range(FIRST_STEPS):
        found = _concentrated(rows, found, f"{folder}/first-{turn}")
    moving = found = stage(_smallest(found), f"{folder}/best")
    # Kinds whose determinant still falls go on; as it can't fall below that of the tolerances, all come to rest.
    turn = 0
    while not moving.isEmpty():
        before = moving.select("kind", F.col("determinant").alias("before"))
        closer = _concentrated(rows, moving, f"{folder}/closer-{turn}").join(before, "kind")
        moving = stage(closer.filter(F.col("determinant") < F.col("before") - LEAST_FALL).drop("before"), f"{folder}/moving-{turn}")
        found, turn = found.unionByName(moving), turn + 1
    found = stage(_smallest(found).drop("determinant", "guess"), f"{folder}/rest")
    # The core is narrower than its group; the median distance tells by how much.
    spread = rows.join(found, "kind").groupBy("kind").agg(F.greatest(F.percentile_approx(_distance(), 0.5) / MEDIAN, F.lit(1.0)).alias("spread"))
    return stage(found.drop("scale").join(spread.withColumnRenamed("spread", "scale"), "kind"), f"{folder}/usual")


def judges(rows: DataFrame) -> DataFrame:
    """kind and judge of each group: itself, its language or everything, whichever is the first
    with enough documents."""
    sizes = rows.groupBy("kind", "language").agg(F.count("*").alias("n"))
    languages = sizes.groupBy("language").agg(F.sum("n").alias("n_language"))
    wider = F.when(F.col("n_language") >= LEAST_GROUP, F.col("language")).otherwise(EVERYTHING)
    return sizes.join(languages, "language").select("kind", F.when(F.col("n") >= LEAST_GROUP, F.col("kind")).otherwise(wider).alias("judge"))


def judged_documents(docs: DataFrame) -> DataFrame:
    """doc_id, the statistics, base_failed, distance and kept of every row of ``docs`` (doc_id,
    text, lang, source).

    Texts of fewer than 20 words, or with more than 30 % of their words in repeated passages, fail
    outright and estimate nothing; their distance is null. A null text has no words. Null languages
    and sources are groups of their own; groups of fewer than 20 documents that don't fail are judged
    by their language, and small languages by all documents. Repeated rows get equal answers. Other columns are ignored."""
    folder = run_folder(docs.sparkSession, "outliers")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.to_json(F.struct("lang", "source")).alias("kind"),
                       F.concat(F.lit("language "), F.to_json(F.struct("lang"))).alias("language"))
    rows = with_statistics(docs).drop("text").withColumns(_measures())
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = stage(rows.withColumn("base_failed", failed), f"{folder}/statistics")
    passed = rows.filter("NOT base_failed")
    judge = stage(judges(passed), f"{folder}/judges")
    wider = stage(judge.filter("judge <> kind").select(F.col("judge").alias("kind")).distinct(), f"{folder}/wider")
    models = passed.select(F.explode(F.array("language", F.lit(EVERYTHING))).alias("kind"), *NAMES).join(wider, "kind", "left_semi")
    found = usual(stage(passed.select("kind", *NAMES).union(models), f"{folder}/models"), folder).withColumnRenamed("kind", "judge")
    rows = rows.join(stage(judge.join(found, "judge"), f"{folder}/judged-by"), "kind", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       F.coalesce(F.col("distance") <= FARTHEST, F.lit(False)).alias("kept"), "distance")


def kept_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict for the whole table of documents."""
    return judged_documents(read_table(spark, base_dir, "documents"))
