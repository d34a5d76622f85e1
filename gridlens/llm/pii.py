"""Personal data in texts: fixed patterns, and a conditional random field over word shapes.

Patterns find e-mail and IP addresses, card and phone numbers in their plain forms.  A
linear-chain conditional random field learns from a small labelled table what other forms look
like by shape, such as national phone numbers or ``jane (at) example.org``, and marks those.
Its best labels come from Viterbi decoding, in numpy, of many word sequences at a time.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.text_arrays import WordArrays, chunks

KINDS = ("email", "ip", "card", "phone")
LABELS = ["O"] + [f"{place}-{kind}" for kind in KINDS for place in "BI"]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OUTER = "\"'([{<>}]),;:!?."  # punctuation around a word that isn't part of the data

# The labelled table: made-up snippets with personal data in braces after its kind.  Every 0
# stands for any digit, every # for any hexadecimal one and every ~ for any lower-case word.
EXAMPLES = """
call {phone:(000) 000-0000} now | phone {phone:000-000-0000} or | tel {phone:000.000.0000} ext | fax {phone:000 000 0000} and
mobile {phone:0000 000000} at | ring {phone:00000 000000} today | at {phone:0000 0000000} or | office {phone:0000-0000000} from | desk {phone:000/0000000} or
number {phone:00 00 00 00 00} please | under {phone:(0000) 000 0000} until | abroad {phone:+00 (000) 000-0000} or | {phone:+00 0000 000000} only
write to {email:~ (at) ~.org} or | mail {email:~.~ (at) ~.com} today | reach {email:~ [at] ~.net} at | ask {email:~00 (at) ~.org} for
to {email:~ @ ~.org} please | from {email:~.~ @ ~.com} we | {email:~@~.org} has | by {email:~.~00@~.~.com} and | {email:~-~@~.net} or
card {card:0000.0000.0000.0000} until | paid with {card:0000/0000/0000/0000} on | card {card:0000_0000_0000_0000} is
from {ip:00.000.00.000} came | host {ip:000.00.0.00} is | address {ip:####:####:0:0:####:####:####:####} has | via {ip:fe80::###:####:####:####} to
node {ip:####:###::####:##} and | peer {ip:####:##:####::#} is | {ip:##::####:####:####} or | mail {email:~.~@~.~.com} or | to {email:~@~.~.net} and | {email:~.~@~.org}
on 0000-00-00 we | by 00/00/0000 the | the 00.00.0000 was | at 00:00 and | at 00:00:00 on | from 0000 to 0000 it | in 0000-0000 they
about 00 of 000 people | some 0,000 or | costs 00.00 euros | for $0,000.00 each | near 0.00 and 0.000 of | version 0.0.0 came | release 00.0.0 has
part 0 of 0 | page 000 and 000 | items 0 0 0 and | rows 00 00 00 of | scores 00-00 and 0-0 | order 00000000 was | invoice ~-0000-000 is
ISBN 000-0-000-00000-0 for | section 0.0.0.0.0 says | room 0a or 00b | 00th of | 0000s and | the ~0 ~00 | code 0000-000 in | size 00x00 of
reply @~ and | follow @~00 for | 0 @ 00 each | prices 00 @ 0.00 of | chapter 0 000 words | 000 000 inhabitants | 0 000 000 people | id 0000000000000 of
meet (at) noon | stop [at] once | total 000000 | 0000 000 tons | 00 000 of | year 0000 0000 | key 0a0b0c0d of | 00:00-00:00 daily | hash 0a00b00c0d00 was
"""
COPIES = 12  # of each snippet, with other digits and words
BRIDGES = ("@", "(at)", "[at]")  # stand between the parts of an address

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - len(before) + len(before.rstrip(LOCAL_PART))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        # A local part can't reach over an earlier @, nor into a match.
        done = match.end() if match else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of the leftmost matches of each kind, by kind, then start.

    IP parts are at most 255; cards have 16 to 19 digits and pass the Luhn check; phone
    numbers have 8 to 15 digits.  A match that fails this is dropped and not retried."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _shape(word: str) -> str:
    """Letters as X or x, digits as 9, runs shortened: ``Ab12@x`` becomes ``Xx9@x``."""
    shape = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_A-Z]", "x", re.sub(r"[A-Z]", "X", word[:64])))
    return re.sub(r"(.)\1+", r"\1", shape)


def _features(words: Sequence[str]) -> list[tuple[str, ...]]:
    """The features of each word of a sequence: its shape, those beside it, the lengths of its
    groups of digits, whether an ``@`` stands inside, and whether the digits make a valid card
    number or address."""
    shapes = ["^", *map(_shape, words), "$"]
    groups = ["^", *(re.sub(r"[0-9]+", lambda m: str(len(m[0])), re.sub(r"[^\W\d_]+", "x", w[:64])) for w in words), "$"]
    out = []
    for i, word in enumerate(words):
        digits = re.sub(r"[^0-9]", "", word)
        valid = 16 <= len(digits) <= 19 and passes_luhn(digits)
        parts = word.split(".")
        address = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
        out.append((
            f"shape {shapes[i + 1]}", f"before {shapes[i]}", f"after {shapes[i + 2]}",
            f"groups {groups[i + 1]}", f"groups {groups[i]} {groups[i + 1]}", f"groups {groups[i + 1]} {groups[i + 2]} after",
            f"digits {min(len(digits), 20)}", f"at {word.find('@') > 0}", f"valid {valid} {address}",
            f"colons {min(word.count(':'), 4)}",
        ))
    return out


def candidate_runs(texts: Sequence[str]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(text, [(start, end), ...]) of the runs of words that hold a digit or an ``@`` or stand
    beside one of ``BRIDGES``, less the punctuation around them.  All other words are outside
    by definition, so each run can be decoded on its own."""
    words = WordArrays(texts)
    codes = words.codes
    marks = np.concatenate([[0], np.cumsum(((codes >= 48) & (codes <= 57)) | (codes == 64))])
    held = marks[words.ends] > marks[words.starts]
    for bridge in BRIDGES:
        at = np.flatnonzero(words.ends - words.starts == len(bridge))
        for i, c in enumerate(bridge):
            at = at[codes[words.starts[at] + i] == ord(c)]
        for near in (at - 1, at, at + 1):
            near = near[(near >= 0) & (near < len(held))]
            held[near] = True
    holds = np.flatnonzero(held)
    breaks = np.flatnonzero((np.diff(holds, prepend=-2) != 1) | (np.diff(words.docs[holds], prepend=-1) != 0))
    for lo, hi in zip(breaks, np.append(breaks[1:], len(holds))):
        run = holds[lo:hi]
        doc = int(words.docs[run[0]])
        text, offset, spans = texts[doc], words.offsets[doc], []
        for start, end in zip(words.starts[run] - offset, words.ends[run] - offset):
            word = text[start:end]
            left = len(word) - len(word.lstrip(_OUTER))
            spans.append((int(start) + left, int(start) + max(len(word.rstrip(_OUTER)), left)))
        yield doc, spans


def _labels(run: Sequence[tuple[int, int]], found: Sequence[Span]) -> list[int]:
    """The label of each word of a run under pattern matches, later kinds first."""
    out = [0] * len(run)
    for kind, start, end in found:
        inside = [i for i, (a, b) in enumerate(run) if a < end and b > start]
        for i in inside:
            out[i] = 1 + 2 * KINDS.index(kind) + (i != inside[0])
    return out


@dataclass
class ShapeField:
    """Weights of a linear-chain conditional random field."""

    features: dict[str, int]
    emit: np.ndarray  # feature x label
    move: np.ndarray  # label x label

    def potentials(self, run: Sequence[tuple[str, ...]]) -> np.ndarray:
        return np.array([self.emit[[self.features[f] for f in word if f in self.features]].sum(0) for word in run])

    def decode(self, runs: Sequence[Sequence[tuple[str, ...]]]) -> list[np.ndarray]:
        """The best labels of each run; runs of one length are decoded together."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
        sizes = np.array([len(r) for r in runs])
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            scores = np.stack([self.potentials(runs[i]) for i in own])
            total, back = scores[:, 0], []
            for step in range(1, size):
                ways = total[:, :, None] + self.move
                back.append(ways.argmax(1))
                total = ways.max(1) + scores[:, step]
            path = [total.argmax(1)]
            for ways in reversed(back):
                path.append(ways[np.arange(len(own)), path[-1]])
            for i, labels in zip(own, np.stack(path[::-1], axis=1)):
                out[i] = labels
        return out


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit_field(runs: Sequence[Sequence[tuple[str, ...]]], labels: Sequence[Sequence[int]], counts: Sequence[int],
              rounds: int = 150, rate: float = 0.3, shrink: float = 0.02) -> ShapeField:
    """Fits the field by gradient ascent on the penalised likelihood of labelled runs, each
    weighing the square root of how often it occurs."""
    names = {f: i for i, f in enumerate(sorted({f for run in runs for word in run for f in word}))}
    k = len(LABELS)
    field = ShapeField(names, np.zeros((len(names), k)), np.zeros((k, k)))
    if not runs:
        return field
    weights = np.sqrt(np.asarray(counts, float))
    weights /= weights.sum()
    groups = []
    sizes = np.array([len(r) for r in runs])
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        at = np.array([[[names[f] for f in word] for word in runs[i]] for i in own])
        groups.append((at, np.eye(k)[[labels[i] for i in own]], weights[own]))
    squares = [np.full_like(field.emit, 1e-8), np.full_like(field.move, 1e-8)]
    for _ in range(rounds):
        emit, move = -shrink * field.emit / len(runs), -shrink * field.move / len(runs)
        for at, truth, weight in groups:
            scores, size = field.emit[at].sum(2), at.shape[1]
            ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
            for i in range(1, size):
                ahead.append(_logsum(ahead[-1][:, :, None] + field.move, 1) + scores[:, i])
                behind.append(_logsum((behind[-1] + scores[:, size - i])[:, None, :] + field.move, 2))
            behind.reverse()
            whole = _logsum(ahead[-1], 1)
            expected = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - whole[:, None, None])
            gap = (truth - expected) * weight[:, None, None]
            np.add.at(emit, at, np.repeat(gap[:, :, None, :], at.shape[2], axis=2))
            for i in range(1, size):
                pair = np.exp(ahead[i - 1][:, :, None] + field.move + (scores[:, i] + behind[i])[:, None, :] - whole[:, None, None])
                move += ((truth[:, i - 1, :, None] * truth[:, i, None, :] - pair) * weight[:, None, None]).sum(0)
        for value, step, square in ((field.emit, emit, squares[0]), (field.move, move, squares[1])):
            square += step**2
            value += rate * step / np.sqrt(square)
    return field


def _plain(values: pd.Series) -> list[str]:
    return [v if isinstance(v, str) else "" for v in values]


def labelled_snippets(table: str = EXAMPLES, copies: int = COPIES, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """The snippets of a labelled table with their spans, each ``copies`` times."""
    rng = random.Random(seed)
    fill = {"0": lambda: rng.choice("0123456789"), "#": lambda: rng.choice("0123456789abcdef"), "~": lambda: "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 9)))}
    out = []
    for snippet in re.split(r" \| |\n", table.strip()) * copies:
        text, spans = "", []
        for plain, kind, data in re.findall(r"([^{]*)(?:\{(\w+):([^}]*)\})?", snippet):
            text += re.sub("[0#~]", lambda m: fill[m[0]](), plain)
            if kind:
                start = len(text)
                text += re.sub("[0#~]", lambda m: fill[m[0]](), data)
                spans.append((kind, start, len(text)))
        out.append((text, spans))
    return out


def learn_shapes(snippets: Sequence[tuple[str, list[Span]]] | None = None) -> ShapeField:
    """Learns the field from labelled snippets, by default those of ``EXAMPLES``."""
    snippets = labelled_snippets() if snippets is None else snippets
    runs, labels = [], []
    for doc, run in candidate_runs([text for text, _ in snippets]):
        text, spans = snippets[doc]
        runs.append(_features([text[a:b] for a, b in run]))
        labels.append(_labels(run, spans))
    return fit_field(runs, labels, [1] * len(runs))


def _joined(spans: Sequence[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _possible(kind: str, text: str) -> bool:
    """Whether marked words can be what they are marked as, by their digits."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 7 <= len(digits) <= 15
    parts = text.split(".")
    return kind == "email" or ":" in text or len(parts) == 4 and all(p.isdigit() and int(p[:9]) < 256 for p in parts)


def added_spans(text: str, runs: list[list[tuple[int, int]]], labels: list[np.ndarray], found: Sequence[Span]) -> list[Span]:
    """Spans of labelled words of a text that touch no pattern match."""
    out = []
    for run, marks in zip(runs, labels):
        i = 0
        while i < len(run):
            j = i + 1
            if marks[i]:
                kind = (marks[i] - 1) // 2
                while j < len(run) and marks[j] == 2 + 2 * kind:
                    j += 1
                start, end = run[i][0], run[j - 1][1]
                if start < end and _possible(KINDS[kind], text[start:end]) and all(b <= start or a >= end for _, a, b in found):
                    out.append((KINDS[kind], start, end))
            i = j
    return out


def find_personal_data(docs: DataFrame, field: ShapeField) -> DataFrame:
    """Adds to ``docs`` (text) the pattern matches ``base`` and all spans ``spans``, both as
    comma-joined ``kind:start:end`` ordered by kind and start (code points, end exclusive),
    and ``n_<kind>``, the number of pattern matches of each kind.

    Null counts as an empty text, which has no spans.  The whole of a long text is searched.
    Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    counts = [f"n_{kind}" for kind in KINDS]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base string, spans string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = _plain(batch), []
            for part in chunks(texts):
                own = texts[part]
                runs: list[list] = [[] for _ in own]
                for doc, run in candidate_runs(own):
                    runs[doc].append(run)
                flat = [_features([own[d][a:b] for a, b in run]) for d, some in enumerate(runs) for run in some]
                labels = iter(shared.value.decode(flat))
                for text, some in zip(own, runs):
                    found = pattern_spans(text) if some else []
                    more = added_spans(text, some, [next(labels) for _ in some], found)
                    every = sorted(found + more, key=lambda s: (KINDS.index(s[0]), s[1]))
                    rows.append((*(sum(s[0] == kind for s in found) for kind in KINDS), _joined(found), _joined(every)))
            yield pd.DataFrame(rows, columns=[*counts, "base", "spans"])

    kept = docs.drop(*counts, "base", "spans")
    return kept.withColumn("_found", search.asNondeterministic()("text")).select(*[F.col(f"`{c}`") for c in kept.columns], "_found.*")


def run_find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_personal_data(docs, learn_shapes()).select(
        "doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans"
    )
