"""Find credentials in texts by fixed patterns and a small neural network.

Three patterns (assigned passwords and keys, cloud access ids, long hexadecimal
strings) give findings that always count. Every other string that could be a
credential is a candidate: at least ``SHORTEST`` characters of the usual alphabet
with a digit, or ``SHORTEST_VALUE`` after a colon or an equals sign. A character
convolutional network reads each candidate with the characters around it, long
ones piece by piece, and gives the probability that it is a secret. Candidates
above the threshold are added as findings of kind "network".

The network is trained on labelled findings: strings that the patterns found are
secrets, and words of the documents are not. Other candidates are unlabelled, as
secrets that the patterns miss are among them. Secrets are also drawn anew, with
the lengths of those found but in other alphabets, and words are put together to
the names, numbers, dates and paths that texts are full of. So the network learns
what random strings look like, not the patterns' own key names.

Some forms of secrets are left out of training. Probabilities are calibrated on
them and on held-out words, and the threshold is the highest one that keeps the
asked share of these unseen forms.

Null and empty texts have no findings. Positions count code points, the end is
exclusive. Repeated ids are scanned row by row.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "network")
SHORTEST = 16
SHORTEST_VALUE = 8
BEFORE, INSIDE, AFTER = 24, 44, 4
WIDTH = BEFORE + INSIDE + AFTER

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
_VALUE = re.compile(rf"[:=]\x20*[\"']?([A-Za-z0-9+/_=-]{{{SHORTEST_VALUE},}})")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[A-Za-z]{4,}")

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_ALNUM = _LETTERS + _LETTERS.upper() + "0123456789"
# Alphabets of secrets drawn for training; those of unseen forms only set the threshold.
ALPHABETS = ["0123456789abcdef", _LETTERS + "0123456789", _ALNUM, _ALNUM + "+/", _ALNUM + "-_"]
UNSEEN_ALPHABETS = ["0123456789ABCDEF", _LETTERS.upper() + "0123456789"]

# Characters as the network sees them: 0 outside the text, 1 other, then printable ASCII.
_CODE = np.ones(0x110000, dtype=np.uint8)
_CODE[32:127] = np.arange(2, 97)


def pattern_findings(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, value start) of all findings of the fixed patterns."""
    found = []
    lower = text.lower()
    if any(n in lower for n in _NAMES):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)
                  if m.end() - m.start() >= 16]
    if _DIGIT.search(text) or found or len(text) >= 32:
        found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def other_candidates(text: str, found: list[tuple[int, int, int, int]]) -> list[tuple[int, int]]:
    """(start, end) of strings that could be credentials and overlap no finding."""
    spans = []
    if _DIGIT.search(text):
        spans += [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(text, *m.span())]
    if ":" in text or "=" in text:
        spans += [m.span(1) for m in _VALUE.finditer(text)]
    out, reach = [], 0
    taken = [(start, end, False) for start, _, end, _ in found]
    for start, end, free in sorted(taken + [(s, e, True) for s, e in spans], key=lambda x: (x[0], x[2], -x[1])):
        if free and start >= reach:
            out.append((start, end))
        elif not free and out and out[-1][1] > start:
            out.pop()
        reach = max(reach, end)
    return out


def windows(text: str, start: int, end: int) -> list[np.ndarray]:
    """Character codes of a candidate's pieces, each with what stands before the candidate."""
    return [window(text, start, min(end, at + INSIDE), at) for at in range(start, end, INSIDE)]


def window(text: str, start: int, end: int, piece: int | None = None) -> np.ndarray:
    """Character codes of a candidate (or its ``piece``) and its surroundings, the value at a fixed place."""
    out = np.zeros(WIDTH, dtype=np.uint8)
    before = text[max(0, start - BEFORE):start]
    piece = start if piece is None else piece
    value = text[piece:min(end, piece + INSIDE)]
    after = text[end:end + AFTER]
    for at, part in ((BEFORE - len(before), before), (BEFORE, value), (BEFORE + INSIDE, after)):
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        out[at:at + len(part)] = _CODE[codes]
    return out


@dataclass
class CharNetwork:
    """Embedding, one convolution, the maximum over positions, and a linear output."""

    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    @classmethod
    def new(cls, rng: np.random.Generator, size: int = 8, width: int = 5,
            filters: int = 24) -> CharNetwork:
        return cls(rng.normal(0, 0.3, (97, size)), rng.normal(0, 0.2, (width * size, 2 * filters)),
                   np.zeros(2 * filters), rng.normal(0, 0.2, 3 * filters + 1))

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        width = len(self.kernel) // self.embedding.shape[1]
        places = np.lib.stride_tricks.sliding_window_view(codes, width, axis=1)
        seen = self.embedding[places].reshape(*places.shape[:2], -1)
        active = np.maximum(seen @ self.kernel + self.bias, 0)
        # Half of the filters read the surroundings and the value apart, half only the value.
        half = len(self.bias) // 2
        tops = [active[:, :BEFORE, :half].argmax(1), active[:, BEFORE:, :half].argmax(1) + BEFORE,
                active[:, BEFORE:, half:].argmax(1) + BEFORE]
        rows = np.arange(len(codes))[:, None]
        filters = [np.arange(half), np.arange(half), np.arange(half, 2 * half)]
        pooled = np.concatenate([active[rows, t, f] for t, f in zip(tops, filters, strict=True)], 1)
        return places, seen, np.concatenate(tops, 1), np.concatenate(filters), pooled

    def margin(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[k:k + 512])[-1] @ self.output[:-1] + self.output[-1]
                 for k in range(0, len(codes), 512)]
        return np.concatenate(parts) if parts else np.empty(0)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.margin(codes) + self.shift, -30, 30)))

    def gradients(self, codes: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, by embedding, kernel, bias and output."""
        places, seen, tops, filters, pooled = self._forward(codes)
        margin = pooled @ self.output[:-1] + self.output[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - target) / len(target)
        back = error[:, None] * self.output[:-1] * (pooled > 0)
        rows = np.arange(len(codes))[:, None]
        inputs = seen[rows, tops]
        kernel, bias = np.zeros_like(self.kernel), np.zeros_like(self.bias)
        np.add.at(kernel.T, filters, np.einsum("nk,nkd->kd", back, inputs))
        np.add.at(bias, filters, back.sum(0))
        into = (back[:, :, None] * self.kernel.T[filters]).reshape(-1, self.embedding.shape[1])
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, places[rows, tops].reshape(-1), into)
        return [embedding, kernel, bias, np.append(pooled.T @ error, error.sum())]


def train_network(codes: np.ndarray, target: np.ndarray, unseen: np.ndarray | None = None, recall: float = 0.95,
                  steps: int = 600, batch: int = 64) -> CharNetwork | None:
    """Train, calibrate and set the threshold; None without examples of both kinds.

    ``unseen`` marks examples that are not trained on, a random quarter by default.
    Two numbers that scale and shift the output are fitted to them, and the threshold
    is the highest that at least the share ``recall`` of the secrets among them reaches.
    """
    rng = np.random.default_rng(0)
    if unseen is None:
        unseen = rng.permutation(len(target)) % 4 == 0
    yes, no = np.flatnonzero((target == 1) & ~unseen), np.flatnonzero((target == 0) & ~unseen)
    if not len(yes) or not len(no) or len(np.unique(target[unseen])) < 2:
        return None
    network = CharNetwork.new(rng)
    weights = [network.embedding, network.kernel, network.bias, network.output]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(yes, batch // 2), rng.choice(no, batch // 2)])
        rate = 0.01 * (1 - 0.9 * step / steps)
        for w, g, m, s in zip(weights, network.gradients(codes[rows], target[rows]), means, squares,
                              strict=True):
            m *= 0.9
            m += 0.1 * g
            s *= 0.99
            s += 0.01 * g * g
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    margin, truth = network.margin(codes[unseen]), target[unseen]
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(network.scale * margin + network.shift, -30, 30))) - truth
        network.scale -= 0.05 * float((error * margin).mean() + 0.01 * (network.scale - 1))
        network.shift -= 0.05 * float(error.mean())
    reached = np.sort(network.probability(codes[unseen])[truth == 1])
    network.threshold = float(reached[int((1 - recall) * len(reached))])
    return network


def _drawn_secret(rng: random.Random, length: int, unseen: bool) -> str:
    """A random string; every other one begins with a short name, as issued tokens do."""
    value = "".join(rng.choices(rng.choice(UNSEEN_ALPHABETS if unseen else ALPHABETS), k=length))
    if rng.random() < 0.5:
        value = "".join(rng.choices(_LETTERS, k=rng.randint(2, 4))) + rng.choice("_-") + value
    return value


def _harmless(rng: random.Random, words: list[str]) -> str:
    """Words, numbers, dates, names and paths of at least ``SHORTEST_VALUE`` characters."""
    def word() -> str:
        return rng.choice([str.lower, str.lower, str.capitalize, str.upper])(rng.choice(words))

    def number() -> str:
        return str(rng.randint(0, 10 ** rng.randint(1, 6)))
    date = f"{rng.randint(1990, 2040)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    forms = [lambda: word() + word(), lambda: word(), lambda: word() + number(),
             lambda: rng.choice("-_/").join([word(), word(), rng.choice([word(), number()])]),
             lambda: "".join(word().capitalize() for _ in range(3)) + rng.choice(["", number()]),
             lambda: date + rng.choice(["", "T" + number(), "_" + word(), "/" + word()]),
             lambda: str(rng.randint(10**7, 10 ** rng.randint(8, 20))),
             lambda: rng.choice("=-_+/x0") * rng.randint(8, 40),
             lambda: "/".join([date[:4], word(), word() + "-" + number()]), lambda: word() + "=" + number() + word()]
    value = rng.choice(forms)()
    return value if len(value) >= SHORTEST_VALUE else value + rng.choice("-_") + word() + word()


def examples(secrets: list[str], words: list[str], n: int = 12_000,
             seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, target and whether it is unseen, of ``n`` examples made from labelled strings.

    A third of the secrets are those given. Both kinds stand in the same surroundings.
    """
    rng = random.Random(seed)
    codes, target, unseen = [], [], []
    for k in range(n if words else 0):
        is_secret, held = k % 2 == 1, rng.random() < 0.25
        if not is_secret:
            value = _harmless(rng, words)
        elif secrets and not held and rng.random() < 0.33:
            value = rng.choice(secrets)
        else:
            length = min(len(rng.choice(secrets)), 64) if secrets and rng.random() < 0.3 else rng.randint(10, 48)
            value = _drawn_secret(rng, length, held)
        before = " ".join(rng.choices(words, k=4)) + rng.choice(["", "_id", "Key"]) + rng.choice(
            [" ", " ", ": ", "=", " = ", ': "', "='", '": "'])
        text = before + value + rng.choice([" ", ".", "\n", '"', "'", ", "]) + rng.choice(words)
        codes.append(window(text, len(before), len(before) + len(value)))
        target.append(float(is_secret))
        unseen.append(held)
    return np.array(codes, dtype=np.uint8).reshape(-1, WIDTH), np.array(target), np.array(unseen, dtype=bool)


def labelled_findings(documents: DataFrame, text: str = "text",
                      max_findings: int = 4000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training examples from the patterns' findings and the words of all documents.

    At most ``max_findings`` different ones of each are used, chosen by a hash.
    """
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, kinds = [], []
            for value in batch["text"]:
                content = value.as_py() or ""
                own = [content[s:e] for _, _, e, s in pattern_findings(content)]
                at = zlib.crc32(content[:64].encode("utf-8", "surrogatepass")) % max(1, len(content))
                word = _WORD.search(content, at)
                values += own + ([word[0]] if word else [])
                kinds += [1] * len(own) + [0] * bool(word)
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(kinds, pa.int32())],
                                             ["value", "secret"])

    found = documents.select(F.col(text).alias("text")).mapInArrow(gathered, "value string, secret int").distinct()
    found = [[r.value for r in found.where(F.col("secret") == kind).orderBy(F.xxhash64("value"), "value")
              .limit(max_findings).collect()] for kind in (1, 0)]
    return examples(*found)


def find_secrets(documents: DataFrame, network: CharNetwork | None, text: str = "text",
                 key: str = "doc_id", keep_text: bool = False) -> DataFrame:
    """One row per document: key and findings, an array of (start, kind, end, probability).

    Findings are in the order of start, then of ``KINDS``. The probability is
    the network's, or null without one. ``keep_text`` adds all input columns.
    """
    finding = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()),
                         ("probability", pa.float64())])
    columns = documents.columns if keep_text else [key]
    used = list(dict.fromkeys([*columns, text]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, codes, first, sizes = [], [], [], []
            for value in batch[text]:
                content = value.as_py() or ""
                found = pattern_findings(content)
                own = [(s, k, e, v) for s, k, e, v in found]
                if network is not None:
                    own += [(s, 3, e, s) for s, e in other_candidates(content, found)]
                    for _, _, e, v in own:
                        first.append(len(codes))
                        codes += windows(content, v, e)
                spans += own
                sizes.append(len(own))
            chance = [None] * len(spans)
            if codes:  # the most suspicious piece counts
                chance = np.maximum.reduceat(network.probability(np.array(codes)), first)
            out, at = [], 0
            for size in sizes:
                own = [(s, k, e, p) for (s, k, e, _), p in
                       zip(spans[at:at + size], chance[at:at + size], strict=True)
                       if k < 3 or p >= network.threshold]
                out.append([{"start": s, "kind": KINDS[k], "end": e, "probability": p}
                            for s, k, e, p in sorted(own, key=lambda x: x[:3])])
                at += size
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in columns], pa.array(out, pa.list_(finding))],
                names=[*columns, "findings"])

    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns)
    return documents.select(*used).mapInArrow(
        scanned, schema + ", findings array<struct<start: long, kind: string, end: long,"
                          " probability: double>>")


def span_list(findings: F.Column) -> F.Column:
    """Findings as one string of kind:start:end, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def secret_report(documents: DataFrame, network: CharNetwork | None, text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """Counts of the patterns' findings per document, their digest, and all spans."""
    found = find_secrets(documents, network, text, key)
    findings = F.col("findings")
    fixed = F.filter(findings, lambda f: f["kind"] != "network")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")

    return found.select(
        key, *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(span_list(fixed).cast("binary"), 256).alias("base_sha256"),
        span_list(findings).alias("spans"), count("network").alias("n_network"))


def mask_secrets(documents: DataFrame, network: CharNetwork | None, text: str = "text",
                 key: str = "doc_id", mask: str = "[secret]") -> DataFrame:
    """The documents with every found span replaced by ``mask``; other text is unchanged."""
    found = find_secrets(documents, network, text, key, keep_text=True)
    # One pass over the findings in order: the text so far, and where the rest begins.
    start = F.struct(F.lit("").alias("done"), F.lit(1).cast("long").alias("next"))

    def step(state: F.Column, f: F.Column) -> F.Column:
        begins = F.greatest(f["start"] + 1, state["next"])
        between = F.substring(F.col(text), state["next"].cast("int"),
                              (begins - state["next"]).cast("int"))
        fresh = f["end"] + 1 > state["next"]
        return F.struct(
            F.when(fresh, F.concat(state["done"], between, F.lit(mask))).otherwise(state["done"])
            .alias("done"),
            F.greatest(f["end"] + 1, state["next"]).alias("next"))

    masked = F.aggregate("findings", start, step, lambda s: F.concat(
        s["done"], F.substring(F.col(text), s["next"].cast("int"), F.lit(2**31 - 1))))
    return found.withColumn(text, F.when(F.size("findings") > 0, masked).otherwise(
        F.col(text))).drop("findings")
