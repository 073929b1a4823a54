"""Finding e-mail addresses, IP addresses, card and phone numbers in text, with built-in functions only.

1. Four patterns with a check each (``KINDS``) find the data of well-known form.
2. Wide generators propose every run of digits and signs that might be a number
   worth hiding, and every address written with @ or (at).  Proposals may overlap
   the first findings and each other.
3. Boosted trees judge the proposals by their format and by the words and
   characters around them.  They learn from a bounded sample of proposals, those
   that overlap a checked finding against the others, and are written out as
   plain conditional expressions.  Checked addresses are also shown in the forms
   that no pattern knows, with (at) for @.
4. A threshold is set so that ``KEPT_SHARE`` of the checked proposals kept from
   training pass, in all their forms.  However many others pass, those that overlap
   no checked finding are added under the kind ``other``.

All steps are expressions over one row, so no text is moved and a document
with very many findings stays one row.

Edge cases: null and empty texts hold nothing.  If the sample has proposals of
one sort only there is nothing to learn and nothing is added.  Repeated rows
and extra columns have no effect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.llm import spans as span_columns
from equity_trends.llm.samples import bounded_sample
from equity_trends.session import stored
from equity_trends.sources.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
OTHER = "other"
SAMPLE_PROPOSALS = 4_000
TREES = 10
DEPTH = 3
KEPT_SHARE = 0.95

# Repetitions are possessive and begin where a run begins: the matches are those
# of the plain patterns, in time that grows with the text and not its square.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "numbers": r"[0-9](?:[\x20().,/:_-]{0,3}[0-9]){6,}+",
    "addresses": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+",
}
CONTEXT = r"(?i)(phone|tel|call|mobile|fax|card|visa|account|iban|mail|contact|host|server|address|\bip\b)[^\n]{0,12}$"
FEATURES = ["digits", "runs", "longest", "signs", "letters", "dots", "hyphens", "brackets", "named", "glued", "checksum"]


def _worth_a_look(kind: str, text: Column) -> Column:
    """A quick test that spares most texts the pattern."""
    if kind == "email":
        return F.contains(text, F.lit("@"))
    if kind == "phone":
        return F.contains(text, F.lit("+"))
    if kind == "addresses":
        return F.contains(text, F.lit("@")) | F.contains(text, F.lit("at)")) | F.contains(text, F.lit("at]"))
    return text.rlike("[0-9]")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """From the right, every second digit counts double, less 9 if above 9; the sum ends in 0."""
    places = F.sequence(F.lit(1), F.length(digits))
    digit = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    worth = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _place(found: str, gaps: str, i: Column) -> Column:
    """Where match number i begins: after the gaps up to it and the matches before it."""
    add = lambda total, part: total + F.length(part)
    before = F.aggregate(F.slice(gaps, F.lit(1), i + 1), F.lit(0), add)
    return before + F.aggregate(F.slice(found, F.lit(1), i), F.lit(0), add)


def _located(name: str, describe) -> Column:
    """Each match of a pattern as a struct of its start, end and what ``describe`` adds."""
    found, gaps = f"_{name}", f"_{name}_gaps"

    def locate(value: Column, i: Column) -> Column:
        start = _place(found, gaps, i)
        around = F.element_at(gaps, i + 1), F.element_at(gaps, i + 2)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), *describe(value, *around))

    return F.when(F.size(found) > 0, F.transform(found, locate)).otherwise(F.array())


def _features(value: Column, before: Column, after: Column) -> list[Column]:
    """Format and context of a proposal, each as a number."""
    count = lambda pattern: F.length(F.regexp_replace(value, pattern, "")).cast("double")
    runs = F.filter(F.split(value, "[^0-9]+"), lambda run: run != "")
    glued = before.rlike(r"[\p{L}0-9]$") | after.rlike(r"^[\p{L}0-9]")
    values = [
        count("[^0-9]"), F.size(runs).cast("double"),
        F.coalesce(F.array_max(F.transform(runs, lambda run: F.length(run))), F.lit(0)).cast("double"),
        count(r"[\p{L}0-9]"), count(r"\P{L}"), count("[^.]"), count("[^-]"), count("[^()]"),
        F.right(before, F.lit(40)).rlike(CONTEXT).cast("double"), glued.cast("double"),
        _is_valid("card", value).cast("double"),
    ]
    return [v.alias(name) for v, name in zip(values, FEATURES)]


def _in_all_forms(proposals: DataFrame) -> DataFrame:
    """Checked addresses once more for each way to write (at), as their features would be then.

    Phone numbers need no copy: a proposal begins at the first digit, with or without a plus sign.
    """
    forms = [(0, 0, 0), *[(2, signs, brackets) for signs in (1, 3) for brackets in (0, 2)]]
    more = [F.struct(*[F.lit(n).alias(name) for n, name in zip(f, ["letters", "signs", "brackets"])]) for f in forms]
    rewritten = (F.col("label") == 1) & (F.col("address") == 1)
    each = proposals.withColumn("_more", F.explode(F.when(rewritten, F.array(*more)).otherwise(F.array(more[0]))))
    return each.withColumns({n: F.col(n) + F.col(f"_more.{n}") for n in ["letters", "signs", "brackets"]}).drop("_more")


def _as_span(rank: int, kind: str):
    return lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"])


def _checked(rank: int, kind: str) -> Column:
    """The matches of a pattern that pass its check."""
    matches = _located(kind, lambda value, before, after: [_is_valid(kind, value).alias("valid")])
    return F.transform(F.filter(matches, lambda s: s["valid"]), _as_span(rank, kind))


def propose(docs: DataFrame) -> DataFrame:
    """doc_id with its checked findings (``base``) and the generators' proposals with their features."""
    text = F.coalesce("text", F.lit(""))
    patterns = PATTERNS | GENERATORS
    matches = {
        f"_{k}": F.when(_worth_a_look(k, text), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(F.array())
        for k, p in patterns.items()
    }
    found = docs.select("doc_id", text.alias("text"), *[m.alias(name) for name, m in matches.items()])
    gaps = {f"_{k}_gaps": F.when(F.size(f"_{k}") > 0, F.split("text", p, -1)) for k, p in patterns.items()}
    found = found.withColumns(gaps)
    checked = [_checked(rank, kind) for rank, kind in enumerate(KINDS)]
    described = lambda name: lambda *found: [*_features(*found), F.lit(int(name == "addresses")).alias("address")]
    proposals = F.concat(*[_located(name, described(name)) for name in GENERATORS])
    return found.select("doc_id", F.array_sort(F.concat(*checked)).alias("base"), proposals.alias("proposals"))


def _overlaps(spans: str | Column, proposal: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < proposal["end"]) & (s["end"] > proposal["start"]))


def _written_out(node, feature) -> Column:
    """A decision tree as nested conditions."""
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _written_out(node.leftChild(), feature), _written_out(node.rightChild(), feature)
    return F.when(feature(FEATURES[split.featureIndex()]) <= float(split.threshold()), left).otherwise(right)


def fit_judge(proposed: DataFrame, sample: int = SAMPLE_PROPOSALS):
    """A function from a proposal to whether it passes, or None if there is nothing to tell apart.

    Trained on at most ``sample`` proposals of either sort.
    """
    each = proposed.select("doc_id", "base", F.explode("proposals").alias("p"))
    label = _overlaps("base", F.col("p")).cast("double").alias("label")
    each = each.select("doc_id", "p.start", "p.address", *[f"p.{f}" for f in FEATURES], label)
    kept = F.pmod(F.xxhash64("doc_id", "start"), F.lit(4)) == 0
    # At most 6 * sample rows, read many times in training: one file.
    drawn = bounded_sample(each.where(~kept), "label", sample)
    training = stored(_in_all_forms(drawn).coalesce(1), "proposal-sample")
    if training.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(training)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=5).fit(vectors.select("label", "features"))
    roots = [(float(w), tree._java_obj.rootNode()) for w, tree in zip(model.treeWeights, model.trees)]

    def score(feature) -> Column:
        return reduce(lambda a, b: a + b, [F.lit(w) * _written_out(root, feature) for w, root in roots])

    checked = _in_all_forms(each.where(kept & (F.col("label") == 1))).select(score(F.col).alias("score"))
    least = checked.agg(F.percentile("score", F.lit(1 - KEPT_SHARE))).first()[0] or 0.0
    return lambda proposal: score(lambda name: proposal[name]) >= least


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in each row of ``docs`` (doc_id, text).

    Returns doc_id and spans, an array of struct<start, rank, kind, end> by start.
    """
    proposed = stored(propose(docs), "personal-data")
    passes = fit_judge(proposed)
    if passes is None:
        return proposed.select("doc_id", F.col("base").alias("spans"))
    new = F.filter("proposals", lambda p: ~_overlaps("base", p) & passes(p))
    return proposed.select("doc_id", F.array_sort(F.concat("base", F.transform(new, _as_span(len(KINDS), OTHER)))).alias("spans"))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (digest of the
    checked findings), spans (all findings as text) and n_other.
    """
    found = find_personal_data(spark.read.parquet(table_path(root, "documents")))
    base = span_columns.written(span_columns.of_kinds(F.col("spans"), KINDS))
    return found.select(
        "doc_id",
        *span_columns.counts(F.col("spans"), KINDS),
        F.sha2(base, 256).alias("base_sha256"),
        span_columns.written(F.col("spans")).alias("spans"),
        *span_columns.counts(F.col("spans"), [OTHER]),
    )
