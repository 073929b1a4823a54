"""Finding passwords, keys and tokens in text with a linear-chain conditional random field.

Fixed patterns find the secrets that have a known form (``PATTERNS``).  The field
reads the text as words and tags each as the beginning of a secret (B), its
continuation (I) or outside (O).  Words end at white space, quotes, brackets and
the like, and after = and :, so that in settings, query strings and JSON without
blanks every value is a word of its own.  A word is scored by its
shape and length, by the words beside it and by how much the whole text looks
like settings or code; the best sequence of tags is decoded by Viterbi.  Secrets
that only the field finds are added under the kind ``other``; those of the
patterns always stay.

The field is trained on what the patterns find, against look-alikes such as
addresses and numbers.  It learns from at most ``SAMPLE_TEXTS`` texts with a known
secret and as many without, so secrets may be as rare as they like.  Of the places
in these texts, wherever they lie, at most ``SAMPLE_PLACES`` different ones with a
secret and as many without are shown to it.  Most texts cannot
hold a secret: where no word's best score as a secret, with all it could gain
from the transitions, reaches its score as an ordinary word, the best sequence
is known to be O throughout and decoding is skipped.

Edge cases: null and empty texts hold no secrets; if no text holds a secret
to learn from, only the patterns are used.  Texts are read whole and one by
one, so repeated rows and extra columns have no effect.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_trends.llm import spans as span_columns
from equity_trends.llm.samples import bounded_sample
from equity_trends.llm.words import Words, split_words, text_blocks
from equity_trends.session import stored
from equity_trends.sources.tables import table_path

SAMPLE_TEXTS = 6_000
SAMPLE_PLACES = 12_000
KINDS = ["assign", "access", "hex"]
OTHER = "other"
ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
NAMES = ["password", "passwd", "secret", "token", "api_key", "apikey"]
VALUE = re.compile(r"[A-Za-z0-9+/_.-]{12,}={0,2}")
BETWEEN = r"""["'`,;&{}()\[\]<>|?\\]"""
WORD = re.compile(rf"[^\s=:{BETWEEN[1:]}+[=:]*|[=:]+")
SETTING = r"[={]|;[!-~]"  # signs of settings or code rather than prose
AROUND = 4
AROUND_WORDS = "\"'`,.;:!?()[]{}<>%$#*&|~"
TAGS = 3  # O, B, I
O = 0


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the patterns, by start and then kind."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def shape(word: str) -> str:
    """Runs of capitals, small letters, digits and signs, each as one character."""
    if word.isalpha():
        return "a" if word.islower() else "A" if word.isupper() else "Aa"
    kinds = ["9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word[:64]]
    runs = [k for k, before in zip(kinds, [""] + kinds) if k != before]
    return "".join(runs[:8])


def own_features(word: str) -> list[str]:
    """What a word says about itself."""
    core = word.strip(AROUND_WORDS)
    length = min(len(core) // 4, 12)
    digits = sum(map(str.isdigit, core)) if not core.isalpha() else 0
    kind = "digits" if digits == len(core) > 0 else "mixed" if digits else "plain"
    features = [f"length {length}", f"kind {kind}", f"kind {kind} length {length}", f"shape {shape(core)}"]
    if "=" in core or ":" in core:
        features.append("assigns")
    if "@" in core or "//" in core:
        features.append("address")
    if digits and len(re.findall(r"\d[A-Za-z]|[A-Za-z]\d", core)) >= 3:
        features.append("jumbled")
    return features


def neighbour_features(word: str) -> list[str]:
    """What a word says about the words beside it."""
    core = word.strip(AROUND_WORDS.replace(":", ""))
    name = core.lower().rstrip(":=")
    features = [f"word {name}"] if name in NAMES else []
    if core.endswith(("=", ":")):
        features.append("assigns")
    if features:
        return features
    return [f"like {shape(core)[:2]}"]


def features_key(word: str) -> str | tuple:
    """The same for plain words that no feature tells apart."""
    core = word.strip(AROUND_WORDS)
    if core.isalpha() and core.lower() not in NAMES and ":" not in word:
        return min(len(core) // 4, 12), shape(core)
    return word


def split_values(texts: pa.Array) -> Words:
    """The matches of ``WORD`` in each text."""
    return split_words(pc.replace_substring_regex(texts, f"{BETWEEN}|([=:]+)", r"\1 "), lower=False)


@dataclass
class Field:
    """Weights of a linear-chain conditional random field, by role and feature."""

    weights: dict[tuple[str, str], np.ndarray]
    transitions: np.ndarray
    _known: dict[str | tuple, np.ndarray] = field(default_factory=dict, repr=False)

    def word_scores(self, word: str) -> np.ndarray:
        """Scores of the three tags for the word itself, the word after it and the word before it."""
        key = features_key(word)
        if (scores := self._known.get(key)) is None:
            if len(self._known) > 200_000:
                self._known.clear()
            none = np.zeros(TAGS)
            near = neighbour_features(word)
            of = lambda role, features: sum((self.weights.get((role, f), none) for f in features), none)
            scores = np.stack([of("own", own_features(word)), of("before", near), of("after", near)])
            self._known[key] = scores
        return scores

    def file_scores(self, level: np.ndarray) -> np.ndarray:
        table = np.stack([self.weights.get(("file", str(i)), np.zeros(TAGS)) for i in range(3)])
        return table[level]

    def emissions(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tag scores of all words of the texts, and where each text's words start."""
        words = split_values(texts)
        vocabulary = words.vocabulary.to_pylist()
        if not len(words.codes):
            return np.zeros((0, TAGS)), words.starts
        table = np.array([self.word_scores(w) for w in vocabulary])
        total = table[words.codes, 0]
        total[1:] += table[words.codes[:-1], 1]
        total[:-1] += table[words.codes[1:], 2]
        counts = np.diff(words.starts)
        inner = words.starts[:-1][counts > 0]
        edge = inner[inner > 0]  # a text's first word has none before it, its last none after it
        total[edge] -= table[words.codes[edge - 1], 1]
        total[edge - 1] -= table[words.codes[edge], 2]
        signs = pc.fill_null(pc.count_substring_regex(texts, SETTING), 0).to_numpy(zero_copy_only=False)
        share = signs / np.maximum(counts, 1)
        return total + self.file_scores(file_level(share))[words.owners], words.starts

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence of tags, by Viterbi."""
        best, back = scores[0].copy(), np.zeros((len(scores), TAGS), dtype=np.int64)
        best[2] = -np.inf  # nothing continues at the start
        for t in range(1, len(scores)):
            through = best[:, None] + self.transitions
            back[t] = through.argmax(axis=0)
            best = through.max(axis=0) + scores[t]
        tags = np.empty(len(scores), dtype=np.int64)
        tags[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = back[t, tags[t]]
        return tags

    def tagged(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """The texts that hold secrets, with the tags of their words."""
        scores, starts = self.emissions(texts)
        gain = max(0.0, self.transitions.max() - self.transitions[O, O])
        able = np.flatnonzero(scores[:, 1:].max(axis=1, initial=-np.inf) + 2 * gain >= scores[:, O])
        for i in np.unique(np.searchsorted(starts, able, side="right") - 1):
            tags = self.decode(scores[starts[i] : starts[i + 1]])
            if tags.any():
                yield int(i), tags


def file_level(share: np.ndarray) -> np.ndarray:
    """0 for prose, 1 for prose with some settings, 2 for settings or code."""
    return np.digitize(share, [1e-9, 0.1])


def secrets_of_tags(text: str, tags: np.ndarray) -> list[tuple[str, int, int]]:
    """The spans of the values in the words tagged as secrets."""
    words = list(WORD.finditer(text))
    if len(words) != len(tags):  # blanks that only one of the two splitters knows
        return []
    found = []
    for i in np.flatnonzero(tags):
        found += [(OTHER, *m.span()) for m in VALUE.finditer(text, *words[i].span())]
    return found


def _windows(text: str) -> Iterator[tuple[list[str], list[int], int]]:
    """Training examples of a text: words, tags and file level around secrets, look-alikes and one piece of prose."""
    known, middle = known_secrets(text), len(text) % 8 == 0
    words = list(WORD.finditer(text)) if known or middle or re.search("[0-9]", text) else []
    if not words:
        return
    tags = [O] * len(words)
    starts, ends = [w.start() for w in words], [w.end() for w in words]
    for kind, start, end in known:
        if kind == "assign":
            start = end - len(ASSIGN.match(text, start)[2])
        inside = range(bisect_right(ends, start), bisect_left(starts, end))
        for i in inside:
            tags[i] = 1 if i == inside[0] else 2
    level = int(file_level(np.array(len(re.findall(SETTING, text)) / len(words))))
    marked = [i for i, t in enumerate(tags) if t == 1]
    alike = [i for i, w in enumerate(words) if not tags[i] and any(map(str.isdigit, w.group()))]
    for i in marked + alike + [len(words) // 2][:middle]:
        part = slice(max(0, i - AROUND), i + AROUND + 1)
        yield [w.group() for w in words[part]], tags[part], level


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train_field(examples: list[tuple[list[str], list[int], int]], passes: int = 150, decay: float = 1e-3) -> Field:
    """Maximum likelihood with a quadratic penalty, by forward-backward and Adam steps."""
    names: dict[tuple[str, str], int] = {}
    width = 2 * AROUND + 1
    gold = np.zeros((len(examples), width), dtype=np.int64)
    real = np.zeros((len(examples), width), dtype=bool)
    tokens, features = [], []
    for n, (words, tags, level) in enumerate(examples):
        gold[n, : len(tags)], real[n, : len(tags)] = tags, True
        near = [neighbour_features(w) for w in words]
        for t, word in enumerate(words):
            active = [("own", f) for f in own_features(word)] + [("file", str(level))]
            active += [("before", f) for f in (near[t - 1] if t else [])]
            active += [("after", f) for f in (near[t + 1] if t + 1 < len(words) else [])]
            tokens += [n * width + t] * len(active)
            features += [names.setdefault(a, len(names)) for a in active]
    tokens, features = np.array(tokens), np.array(features)
    size = len(names) * TAGS
    theta = np.zeros(size + TAGS * TAGS)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    one_hot = np.eye(TAGS)[gold] * real[:, :, None]
    pairs = real[:, 1:, None, None] * one_hot[:, :-1, :, None] * one_hot[:, 1:, None, :]
    for step in range(1, passes + 1):
        weights, moves = theta[:size].reshape(-1, TAGS), theta[size:].reshape(TAGS, TAGS)
        scores = np.stack(
            [np.bincount(tokens, weights=w[features], minlength=gold.size) for w in weights.T], axis=1
        ).reshape(*gold.shape, TAGS)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, width):
            new = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(width - 2, -1, -1):
            new = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], new, behind[:, t + 1])
        total = _log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * real[:, :, None]
        joint = ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        joint = np.exp(np.where(real[:, 1:, None, None], joint, -np.inf))
        off = (one_hot - chance).reshape(-1, TAGS)
        slope = np.stack([np.bincount(features, weights=o[tokens], minlength=len(names)) for o in off.T], axis=1)
        slope = np.append(slope, (pairs - joint).sum(axis=(0, 1))) / len(examples) - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta += 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights, moves = theta[:size].reshape(-1, TAGS), theta[size:].reshape(TAGS, TAGS).copy()
    moves[O, 2] = -50.0  # a secret begins before it continues
    return Field({name: weights[i] for name, i in names.items()}, moves)


def fit_secrets(docs: DataFrame, texts: int = SAMPLE_TEXTS, places: int = SAMPLE_PLACES) -> Field | None:
    """Train on at most ``texts`` rows of ``docs`` with a known secret and as many without; None if no row has one.

    At most ``places`` examples with a secret and as many without reach the driver.
    """
    kinds = {"words": pa.list_(pa.string()), "tags": pa.list_(pa.int32()), "level": pa.int32()}

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (w for text in batch.column(0) for w in _windows(text.as_py()))
            while some := list(islice(found, 5_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds.values())], list(kinds))

    @F.arrow_udf("boolean")
    def has_known_secret(column: pa.Array) -> pa.Array:
        return pa.array([bool(known_secrets(t.as_py() or "")) for t in column], pa.bool_())

    # Spark copies a deterministic function into the sample's filter: two scans of each text and two Python processes a task.
    known = has_known_secret.asNondeterministic()("text").alias("known")
    usable = docs.where(F.length("text") > 0).select("text", known)
    sample = bounded_sample(usable, "known", texts).select("text")
    found = sample.mapInArrow(examples, "words array<string>, tags array<int>, level int").distinct()
    found = stored(found.withColumn("secret", F.array_contains("tags", 1)), "secret-examples")
    drawn = bounded_sample(found, "secret", places).select(*kinds)
    rows = sorted(map(tuple, drawn.collect()))
    return train_field(rows) if any(any(tags) for _, tags, _ in rows) else None


def secrets_column(spark: SparkSession, model: Field | None, text: Column | str = "text") -> Column:
    """All secrets of ``text``: array<struct<kind, start, end>>, by start."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        result: list[list[dict]] = []
        for _, block in text_blocks(texts):
            found = [known_secrets(t.as_py() or "") for t in block]
            for i, tags in shared.value.tagged(block) if shared.value else ():
                more = secrets_of_tags(block[i].as_py(), tags)
                new = [m for m in more if not any(m[1] < end and m[2] > start for _, start, end in found[i])]
                found[i] = sorted(found[i] + new, key=lambda s: (s[1], (KINDS + [OTHER]).index(s[0])))
            result += [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(result, pa.list_(kind))

    return scan(text)


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each span replaced by ``mark``; overlapping spans leave one mark.

    Built from SQL functions, so that finding and hiding secrets takes one Python process a task, not two.
    """

    def hide(done: Column, span: Column) -> Column:
        between = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        longer = F.concat(done["text"], between, F.lit(mark))
        return F.struct(
            F.when(span["start"] >= done["end"], longer).otherwise(done["text"]).alias("text"),
            F.greatest(done["end"], span["end"]).alias("end"),
        )

    nothing = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    whole = F.aggregate(spans, nothing, hide, lambda d: F.concat(d["text"], F.substring(text, d["end"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans
    that the patterns found), spans (all spans as text) and n_other.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = docs.select("doc_id", secrets_column(spark, fit_secrets(docs)).alias("found"))
    base = span_columns.written(span_columns.of_kinds(F.col("found"), KINDS))
    return found.select(
        "doc_id",
        *span_columns.counts(F.col("found"), KINDS),
        F.sha2(base, 256).alias("base_sha256"),
        span_columns.written(F.col("found")).alias("spans"),
        *span_columns.counts(F.col("found"), [OTHER]),
    )
