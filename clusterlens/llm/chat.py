"""Chat formatting: conversations as token sequences with a loss mask.

Each turn is encoded by itself and put together from reserved ids and plain tokens:

    <|turn|> role <|text|> text <|end|>

The reserved ids lie above the tokenizer's own, so no text can produce them. Control strings inside a
text are escaped all the same, because sequences are also read as plain text: a word joiner goes after
their first character, and after the first character of strings that already hold word joiners there.

The loss mask covers the texts of assistant turns. It is a prefix sum over marks: +1 behind the
<|text|> of such a turn, -1 at its <|end|>.

Defined cases: null roles and texts count as empty; turns of equal number are ordered by role and
the digest of their text, those without a number come first; repeated rows are repeated turns; extra columns are ignored;
rows without a conversation id belong together; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKS = ("<|turn|>", "<|text|>", "<|end|>")
# Strings that steer this template or other common ones.
CONTROL = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
PIECE = 50_000
JOINER = "⁠"
_ESCAPE = re.compile("|".join(f"{re.escape(c[0])}(?={JOINER}*{re.escape(c[1:])})" for c in CONTROL))
_UNESCAPE = re.compile("|".join(f"{re.escape(c[0])}{JOINER}(?={JOINER}*{re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda m: m[0] + JOINER, text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[0][0], text)


class Template:
    """The tokenizer of a rank file and the reserved ids that follow its own."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        first = self.encoding.max_token_value + 1
        self.turn, self.text, self.end = range(first, first + len(MARKS))

    def encode(self, role: str, text: str) -> np.ndarray:
        # The tokenizer cannot take very long runs of blanks; pieces decode to the same text.
        whole = self.encoding.encode_ordinary
        plain = lambda text: [i for at in range(0, len(text), PIECE) for i in whole(text[at : at + PIECE])]
        return np.array([self.turn, *plain(escape(role)), self.text, *plain(escape(text)), self.end], dtype=np.int32)

    def loss_mask(self, ids: np.ndarray, learned: bool) -> np.ndarray:
        """1 for tokens to learn, by the prefix sum of where such text begins and ends."""
        marks = np.zeros(len(ids) + 1, dtype=np.int8)
        if learned:
            marks[np.flatnonzero(ids == self.text) + 1] += 1
            marks[np.flatnonzero(ids == self.end)] -= 1
        return np.cumsum(marks[:-1], dtype=np.int8)

    def decode(self, ids: np.ndarray) -> str:
        """Readable text of a sequence, reserved ids shown as their marks."""
        out, at = [], 0
        for cut in [*np.flatnonzero(ids >= self.turn).tolist(), len(ids)]:
            out.append(self.encoding.decode(ids[at:cut].tolist()))
            if cut < len(ids):
                out.append(MARKS[int(ids[cut]) - self.turn])
            at = cut + 1
        return "".join(out)


_templates: dict[bytes, Template] = {}


def _template(ranks: bytes) -> Template:
    """One template per Python worker, as building the tokenizer takes about a second."""
    name = hashlib.sha256(ranks).digest()
    if name not in _templates:
        _templates[name] = Template(ranks)
    return _templates[name]


def _ranks(tokenizer: str | None) -> bytes:
    """The rank file at a path, by default one in TOKENIZER_DIR; a few hundred kB to a few MB."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def format_turns(turns: DataFrame, tokenizer: str | None = None, learned: str = "assistant") -> DataFrame:
    """(conv_id, turn, role, text_order, ids, loss_mask) per row, encoded where the rows are.

    The sequence of a conversation is its rows in the order of (turn, role, text_order).
    """
    ranks = turns.sparkSession.sparkContext.broadcast(_ranks(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _template(ranks.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = [template.encode(r, t) for r, t in zip(part.column(2).to_pylist(), part.column(4).to_pylist())]
                masks = [template.loss_mask(x, r == learned) for x, r in zip(ids, part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:4], pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.int8()))],
                    names=["conv_id", "turn", "role", "text_order", "ids", "loss_mask"],
                )

    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.sha2(text, 256).alias("text_order"), text.alias("text"),
    )
    return rows.mapInArrow(run, "conv_id long, turn long, role string, text_order string, ids array<int>, loss_mask array<tinyint>")


def read_back(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What a reader gets from each sequence: its turns and the text under the loss mask, as digests.

    Rows pass in order and only running digests are kept, so a conversation may be of any length.
    """
    ranks = formatted.sparkSession.sparkContext.broadcast(_ranks(tokenizer))
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_tokens", pa.int64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, current, state = _template(ranks.value), None, None

        def close() -> pa.RecordBatch:
            n, turns, chars, loss, size, tokens = state
            row = [current, n, turns.hexdigest(), chars, loss.hexdigest(), size, tokens]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for conv, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                if state is None or conv != current:
                    if state:
                        yield close()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                middle = int(np.flatnonzero(ids == template.text)[0])
                role, text = (unescape(template.encoding.decode(x.tolist())) for x in (ids[1:middle], ids[middle + 1 : -1]))
                learned = unescape(template.encoding.decode(ids[mask == 1].tolist()))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(template.decode(ids))
                state[5] += len(ids)
        if state:
            yield close()

    rows = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text_order")
    return rows.select("conv_id", "ids", "loss_mask").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
    )
