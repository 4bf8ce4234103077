"""Personal data in texts: formal patterns plus candidates judged by boosted trees.

E-mail and IP addresses, payment cards and international phone numbers that
pass a formal check are always reported. Looser generators propose further,
possibly overlapping spans: card numbers run together, phone numbers without a
country code, spelled-out addresses. Gradient-boosted trees score each
proposal by its format and its surroundings; a threshold per kind, calibrated
on the examples of all texts, selects what to report besides.

No labels are needed. Spans that pass a formal check are the positive examples;
proposals that fail theirs, and fragments of valid spans, are the negative
ones. Proposals no check can decide take no part in training. Spelled-out
addresses are judged as the addresses they stand for.

The fitted trees become one Spark expression, so texts are scored in place,
without a shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webcells.llm.sampling import bounded_sample
from webcells.llm.spans import SPANS, any_of, clear_of, cut, find_spans, free_name, greatest_spans, let, merged, part, tagged

KINDS = ("email", "ip", "card", "phone")

# A match may start only where a run of its characters starts or the previous
# match ended; that is where the leftmost match starts anyway, and it keeps the
# search linear on very long runs.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# High-recall generators; a kind may have several, and their spans may overlap.
GENERATORS = (
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?"
              r"[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]{1,63}+){0,8}+"),
    ("ip", r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{13,19}+"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])"),
    ("phone", r"(?<![0-9])(?:(?:\+|00)[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{3,4}(?![0-9])"),
)
CONTEXT = 24
HINTS = r"(?i)mail|phone|tel|call|fax|mobile|card|visa|credit|address|contact|\bip\b"

SAMPLE_DOCS = 20_000
TREES = 12
DEPTH = 3
PRECISION = 0.98


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


def _unspelled(match: Column) -> Column:
    """``match`` with ``(at)`` and ``(dot)``, also in square brackets, as the characters they name."""
    at = F.regexp_replace(match, r"\x20?[(\[]at[)\]]\x20?", "@")
    return F.regexp_replace(at, r"\x20?[(\[]dot[)\]]\x20?", ".")


def _octets(match: Column) -> Column:
    """Whether every dotted part is a number up to 255."""
    return match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")


def formal_spans(text: Column) -> Column:
    """Spans that pass the formal check of their kind."""
    digits = lambda low, high: lambda m: F.length(_digits(m["match"])).between(low, high)
    return merged(
        tagged(find_spans(text, EMAIL, text.contains("@")), "email", 0),
        tagged(F.filter(find_spans(text, IP, text.rlike(r"[0-9]\.[0-9]")), lambda m: _octets(m["match"])), "ip", 1),
        tagged(F.filter(find_spans(text, CARD), lambda m: digits(14, 19)(m) & _luhn(m["match"])), "card", 2),
        tagged(F.filter(find_spans(text, PHONE, text.contains("+")), digits(10, 15)), "phone", 3))


def _candidates(text: Column, spans: Column) -> Column:
    """Spans with their text, unspelled, and what stands before and after them."""
    around = lambda pieces, s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"),
        _unspelled(part(pieces, s["start"], s["end"])).alias("match"),
        part(pieces, F.greatest(s["start"] - CONTEXT, F.lit(0)), s["start"]).alias("before"),
        part(pieces, s["end"], s["end"] + CONTEXT).alias("after"))
    # Texts without spans are not cut; null texts have none.
    return let(spans, lambda found: let(
        F.when(F.size(found) > 0, cut(text)).otherwise(F.array().cast("array<string>")),
        lambda pieces: F.transform(found, lambda s: around(pieces, s))))


def _features(c: Column) -> Column:
    """Format and context of a candidate as numbers."""
    match, number = c["match"], lambda x: x.cast("double")
    return F.array(
        number(c["rank"]), number(F.length(match)), number(F.length(_digits(match))), number(_luhn(match)),
        number(_octets(match)), number(match.contains("@")), number(match.startswith("+")),
        number(F.length(match) - F.length(F.translate(match, ".", ""))),
        number(F.length(match) - F.length(F.translate(match, " -()", ""))),
        number(match.rlike(r"[A-Za-z0-9-]\.[A-Za-z]{2,}$")),
        number(c["before"].rlike(r"[A-Za-z0-9+.]$")), number(c["after"].rlike(r"^(?:[A-Za-z0-9]|[.-][A-Za-z0-9])")),
        number(c["before"].rlike(HINTS)), number(c["after"].rlike(HINTS)))


def _examples(docs: DataFrame, text: str) -> DataFrame:
    """A labelled feature vector for every example in the texts."""
    body = F.col(text)
    formal, proposed = _candidates(body, formal_spans(body)), _candidates(body, proposals(body))
    half = lambda c: F.floor(F.length(c["match"]) / 2).cast("int")
    halves = lambda c: F.array(
        c.withField("match", c["match"].substr(F.lit(1), half(c)))
        .withField("after", c["match"].substr(half(c) + 1, F.lit(CONTEXT))),
        c.withField("before", c["match"].substr(F.lit(1), half(c)))
        .withField("match", c["match"].substr(half(c) + 1, F.length(c["match"]))))
    failed = lambda c: any_of((c["kind"] == "card") & ~_luhn(c["match"]), (c["kind"] == "ip") & ~_octets(c["match"]),
                              (c["kind"] == "email") & ~c["match"].contains("."))
    labelled = lambda spans, label: F.transform(spans, lambda c: F.struct(
        F.lit(label).alias("label"), c["kind"].alias("kind"), _features(c).alias("features")))
    found = docs.select(formal.alias("formal"), proposed.alias("proposed"))
    return found.select(F.inline(F.concat(
        labelled(F.col("formal"), 1.0), labelled(F.flatten(F.transform("formal", halves)), 0.0),
        labelled(F.filter("proposed", failed), 0.0))))


def proposals(text: Column) -> Column:
    """Every span that any generator proposes."""
    needs = {"email": any_of(*[text.contains(at) for at in ("@", "(at)", "[at]")]), "ip": text.rlike(r"[0-9]\.[0-9]"),
             "card": text.rlike("[0-9]{4}"), "phone": text.rlike("[0-9]{3}")}
    return merged(*[tagged(find_spans(text, pattern, needs[kind]), kind, KINDS.index(kind))
                    for kind, pattern in GENERATORS])


def _tree(node, features: Column) -> Column:
    """A fitted regression tree as a conditional expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()),
                  _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class SpanModel:
    """Boosted trees and the score each kind has to reach."""

    def __init__(self, trees: list, weights: list[float], thresholds: dict[str, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, features: Column) -> Column:
        """Probability that a candidate is personal data."""
        margin = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights):
            margin = margin + _tree(tree, features) * float(weight)
        return 1 / (1 + F.exp(-2 * margin))

    def selects(self, kind: Column, score: Column) -> Column:
        """Whether ``score`` reaches the kind's threshold; kinds without one select nothing."""
        return any_of(F.lit(False), *[(kind == k) & (score >= t) for k, t in self.thresholds.items()])


def fit_span_model(docs: DataFrame, text: str = "text", key: str = "doc_id",
                   sample_docs: int = SAMPLE_DOCS, precision: float = PRECISION) -> SpanModel | None:
    """Fit on about ``sample_docs`` documents; None when they hold no examples of both labels.

    Each kind's threshold is the lowest score at which the examples of all
    ``docs`` scoring as much or more are valid with the wanted precision.
    """
    sample = bounded_sample(docs.select(key, text), key, sample_docs)
    training = (_examples(sample, text).groupBy("label", "kind", "features")
                .agg(F.count("*").cast("double").alias("n")).checkpoint())
    if training.select("label").distinct().count() < 2:
        return None
    fitted = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="n", maxIter=TREES, maxDepth=DEPTH,
                           seed=7).fit(training.withColumn("vector", array_to_vector("features")))
    model = SpanModel([tree._java_obj.rootNode() for tree in fitted.trees], list(fitted.treeWeights), {})
    # At most a hundred scores for each kind come back.
    bins = (_examples(docs, text).groupBy("kind", F.floor(model.score(F.col("features")) * 100).alias("bin"))
            .agg(F.sum("label").alias("valid"), F.count("*").alias("n")).collect())
    for kind in KINDS:
        valid = total = 0.0
        for row in sorted((b for b in bins if b["kind"] == kind), key=lambda b: -b["bin"]):
            valid, total = valid + row["valid"], total + row["n"]
            if valid >= precision * total:
                model.thresholds[kind] = max(row["bin"] / 100, 0.5)
    return model


def find_personal_data(docs: DataFrame, model: SpanModel | None, text: str = "text",
                       into: str = "personal") -> DataFrame:
    """``docs`` with a sorted list of spans (start, rank, end, kind) in column ``into``.

    Whole texts are read. Null and empty texts have no spans, repeated rows
    get equal spans, and all other columns pass through; ``into`` replaces a
    column of that name. Of overlapping proposals the best-scored stays, ties
    to the longer and then the earlier, under its kind with ``likely_`` before
    it; none replaces a formally valid span.
    Without a model only formally valid spans are reported.
    """
    body, kept = F.col(text), [c for c in docs.columns if c != into]
    if model is None:
        return docs.select(*kept, formal_spans(body).alias(into))
    names = [free_name(docs.columns, n) for n in ("formal", "proposed", "scored", "chosen")]
    formal, proposed, scored, chosen = map(F.col, names)
    found = docs.select(*kept, formal_spans(body).alias(names[0]), _candidates(body, proposals(body)).alias(names[1]))
    open_ones = clear_of(proposed, formal)
    judged = found.select(*kept, formal, F.transform(open_ones, lambda c: F.struct(
        model.score(_features(c)).alias("score"), (c["end"] - c["start"]).alias("length"),
        (-c["start"]).alias("early"), c["start"].alias("start"), c["rank"].alias("rank"), c["end"].alias("end"),
        c["kind"].alias("kind"))).alias(names[2]))
    selected = judged.select(*kept, formal, F.filter(
        scored, lambda c: model.selects(c["kind"], c["score"])).alias(names[3]))
    spans = F.array_distinct(F.transform(greatest_spans(chosen), lambda c: F.struct(
        c["start"].alias("start"), (c["rank"] + len(KINDS)).alias("rank"), c["end"].alias("end"),
        F.concat(F.lit("likely_"), c["kind"]).alias("kind"))))
    return selected.select(*kept, merged(formal, spans.cast(SPANS)).alias(into))
