"""Personal data in texts: rules for clear cases, boosted trees for numbers that may be telephone numbers.

Generators propose spans. Emails, IP addresses, card numbers and international telephone numbers that pass
their checks are always reported. Wider patterns also propose overlapping groups of digits without a leading
plus. Boosted trees score those by format and context; they learn from the groups inside spans of the rules
(telephone numbers against cards, addresses and dates), where the plus is hidden from them. A threshold set on
unseen examples decides, and of overlapping spans the one with the best score stays.

Everything is DataFrame expressions, windows and Spark's own trees.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.workdir import materialize, release

KINDS = ("email", "ip", "card", "phone")
# The patterns only start where a run of their characters starts or the last match ended, and never step back
# into a run, so the time grows with the text alone.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12}(?:[\x20-]?[0-9])*+",  # a run of fewer digits never is one
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Groups of digits: with any separators, and in the common local forms.
PROPOSALS = {
    "digits": r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![0-9])",
    "local": r"(?<![0-9])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
EVEN_FROM = 5_000  # examples of a class; beyond that, both classes weigh the same
MIN_EXAMPLES = 40  # of either class; with fewer there is nothing to learn from
FALSE_ALARMS = 0.01

_DATE = r"^\(?(19|20)[0-9]{2}[ .-][0-9]{1,2}[ .-][0-9]{1,2}|^[0-9]{1,2}[.-][0-9]{1,2}[.-](19|20)[0-9]{2}"
_PHONE_WORD = r"(?i)(tel|phone|fone|fon|call|mobile|mobil|cell|fax|whatsapp|sms)[^a-z]{0,8}$"
_NUMBER_WORD = r"(?i)(no|nr|num|number|id|order|invoice|isbn|ref|sku|version|date|account)[^a-z]{0,4}$"
_FEATURES = {
    "n_digits": "length(digits)", "n_chars": "length(value)", "groups": "size(split(value, '[^0-9]+'))",
    "parenthesis": "int(contains(value, '('))", "dots": "length(value) - length(replace(value, '.', ''))",
    "hyphens": "length(value) - length(replace(value, '-', ''))", "spaces": "length(value) - length(replace(value, ' ', ''))",
    "last_group": "length(regexp_extract(value, '([0-9]+)$', 1))", "first_group": "length(regexp_extract(value, '([0-9]+)', 1))",
    "phone_word": f"int(rlike(before, r'{_PHONE_WORD}'))", "number_word": f"int(rlike(before, r'{_NUMBER_WORD}'))",
    "after_letter": "int(rlike(before, '[A-Za-z_=#/]$'))", "before_letter": "int(rlike(after, '^[A-Za-z_=/:%]'))",
}


def _matches(kind: str, pattern: str) -> Column:
    """All matches in the column text, each with the number of characters since the one before."""
    quoted = F.lit(pattern)
    pieces, values = F.split(F.col("text"), quoted, -1), F.regexp_extract_all(F.col("text"), quoted, F.lit(0))
    found = F.transform(F.arrays_zip(pieces.alias("piece"), F.slice(pieces, F.lit(2), F.size(pieces)).alias("next"), values.alias("value")), lambda x: F.struct(
        F.lit(kind).alias("kind"), F.char_length(x["piece"]).alias("gap"), x["value"].alias("value"),
        F.right(x["piece"], F.lit(24)).alias("before"), F.left(x["next"], F.lit(8)).alias("after")))
    # Cheap tests that every match passes; digits may stand alone between separators, so only the pattern itself tells.
    needed = F.contains(F.col("text"), F.lit("@")) if kind == "email" else F.contains(F.col("text"), F.lit("+")) if kind == "phone" else F.col("text").rlike(pattern)
    return F.when(needed, F.filter(found, lambda x: x["value"].isNotNull()))


def _luhn() -> Column:
    """Whether the column digits passes the Luhn check."""
    return F.expr("""aggregate(sequence(1, length(digits)), 0, (total, k) -> total + CASE
        WHEN k % 2 = 1 THEN int(substr(digits, -k, 1))
        WHEN substr(digits, -k, 1) < '5' THEN 2 * int(substr(digits, -k, 1))
        ELSE 2 * int(substr(digits, -k, 1)) - 9 END) % 10 = 0""")


def _proposed(found: DataFrame) -> DataFrame:
    """One row per span of any generator: row, kind, start, end, value, digits, before, after."""
    order = Window.partitionBy("row", "kind").orderBy("place")
    spans = found.select("row", F.posexplode("found").alias("place", "x")).select("row", "place", "x.*")
    length = F.char_length("value")
    end = F.sum(F.col("gap") + length).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return spans.withColumn("end", end).withColumn("start", F.col("end") - length).withColumn(
        "digits", F.regexp_replace("value", "[^0-9]", "")).drop("gap", "place")


def _passes() -> Column:
    small = F.forall(F.split("value", "[.]"), lambda part: F.coalesce(
        F.when(F.length(F.ltrim(part, F.lit("0"))) <= 3, F.concat(F.lit("0"), part).try_cast("long") <= 255), F.lit(False)))
    return (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", small)
            .when(F.col("kind") == "card", F.when(F.length("digits").between(13, 19), _luhn()).otherwise(False))
            .when(F.col("kind") == "phone", F.length("digits").between(9, 15)).otherwise(False))


def _around(spans: DataFrame) -> DataFrame:
    """The digit groups, with the kind of rule span that each overlaps (``meets``), if any."""
    by_start = Window.partitionBy("row").orderBy("start", F.col("sure").desc())
    sure = lambda value: F.when(F.col("sure"), F.struct(value, F.col("kind").alias("kind")))
    before = F.max(sure(F.col("end").alias("at"))).over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(sure(F.col("start").alias("at"))).over(by_start.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    meets = F.when(before["at"] > F.col("start"), before["kind"]).when(after["at"] < F.col("end"), after["kind"])
    return spans.withColumn("meets", meets).where(F.col("kind").isin(*PROPOSALS)).select(
        "*", *[F.expr(rule).cast("double").alias(name) for name, rule in _FEATURES.items()])


def _examples(groups: DataFrame) -> DataFrame:
    """All digit groups of known kind. Those that look the same to the trees make one row, with their number ``n``."""
    label = F.when(F.col("meets") == "phone", 1.0).when(F.col("meets").isNotNull() | F.col("value").rlike(_DATE), 0.0)
    unseen = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(4)) == 0
    known = groups.withColumn("label", label).where("label is not null").withColumn("unseen", unseen)
    return materialize(known.groupBy("label", "unseen", *_FEATURES).agg(F.count("*").alias("n")))


def _score(model: GBTClassificationModel, groups: DataFrame) -> DataFrame:
    ready = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(groups)
    return model.transform(ready).withColumn("score", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


class PhoneModel(NamedTuple):
    """What the trees have learned, to be used on any documents."""

    trees: GBTClassificationModel
    threshold: float


def _fit(groups: DataFrame) -> PhoneModel | None:
    """Trees that tell telephone numbers from other digit groups, and the score from which they are believed."""
    examples = _examples(groups)
    counts = dict(map(tuple, examples.groupBy("label").agg(F.sum("n")).collect()))
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < MIN_EXAMPLES:
        release(examples)
        return None
    share = {label: min(1.0, EVEN_FROM / n) for label, n in counts.items()}
    seen = examples.where("not unseen").withColumn("weight", F.col("n") * F.when(F.col("label") == 1, share[1.0]).otherwise(share[0.0]))
    ready = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(seen)
    model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight").fit(ready)
    limit = _score(model, examples.where("unseen and label = 0")).agg(F.percentile("score", 1 - FALSE_ALARMS, F.col("n"))).first()[0]
    release(examples)
    return PhoneModel(model, max(0.5, limit or 0.0))


def _believed(groups: DataFrame, model: GBTClassificationModel, threshold: float) -> DataFrame:
    """(row, kind, start, end, sure) of the digit groups that the trees take for telephone numbers."""
    likely = _score(model, groups.where(F.col("meets").isNull() & ~F.col("value").rlike(_DATE))).where(
        (F.col("score") > threshold) & F.length("digits").between(9, 15))
    # Spans that overlap, directly or through others, form an island with one survivor.
    by_start = Window.partitionBy("row").orderBy("start", "end", "kind")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    islands = likely.withColumn("new", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int")).withColumn("island", F.sum("new").over(by_start))
    best = islands.groupBy("row", "island").agg(F.max(F.struct("score", (F.col("end") - F.col("start")).alias("length"), -F.col("start"), "end", "start")).alias("x"))
    return best.select("row", F.lit("phone").alias("kind"), "x.start", "x.end", F.lit(False).alias("sure"))


def _candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Written tables: the rows of ``docs`` with all matches, the spans of rules and generators, and the digit groups."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lists = [F.coalesce(_matches(kind, pattern), F.expr("array()")) for kind, pattern in {**RULES, **PROPOSALS}.items()]
    found = materialize(texts.select("row", "doc_id", F.concat(*lists).alias("found")))
    spans = materialize(_proposed(found).withColumn("sure", _passes()).where(F.col("sure") | F.col("kind").isin(*PROPOSALS)))
    return found, spans, materialize(_around(spans))


def fit_phone_model(docs: DataFrame) -> PhoneModel | None:
    """Learn from the clear cases in ``docs``; None with fewer than 40 telephone numbers or 40 other digit groups."""
    tables = _candidates(docs)
    model = _fit(tables[2])
    for table in tables:
        release(table)
    return model


def find_personal_data(docs: DataFrame, model: PhoneModel | None = None) -> DataFrame:
    """(doc_id, spans, sure_spans) for every row of ``docs`` (doc_id, text, other columns).

    Both lists hold (kind, start, end) in characters, end exclusive, by kind (email, ip, card, phone) and start.
    ``sure_spans`` are those of the rules, ``spans`` adds the telephone numbers that the trees find. A null or
    empty text has none. With a ``model`` from ``fit_phone_model`` the spans of a document are the same whatever others
    come with it. Without one the trees learn from ``docs``, and both lists are equal where these hold too few examples.
    """
    found, spans, groups = _candidates(docs)
    model = model or _fit(groups)
    every = spans.where("sure").select("row", "kind", "start", "end", "sure")
    if model is not None:
        every = every.unionByName(_believed(groups, *model))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.struct(number.alias("number"), "start", "end", "kind")
    per_row = every.groupBy("row").agg(F.sort_array(F.collect_list(entry)).alias("spans"),
                                       F.sort_array(F.collect_list(F.when(F.col("sure"), entry))).alias("sure_spans"))
    plain = lambda name: F.transform(F.coalesce(name, F.expr("array()")), lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].cast("long").alias("start"), x["end"].cast("long").alias("end"))).alias(name)
    return found.select("row", "doc_id").join(per_row, "row", "left").select("doc_id", plain("spans"), plain("sure_spans"))
