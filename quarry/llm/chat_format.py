"""Chat formatting: conversations as token ids with a loss mask, assembled from segments that are encoded apart.

A turn reads

    <|im_start|>role<|im_sep|>text<|im_end|>

Each control string is one reserved id after those of the tokenizer. Roles and texts are encoded on
their own and the reserved ids are put between them, so no text can end a turn or begin another. A
text that holds a control string is escaped as well, so that the conversation written out as plain
text has one reading only: "<", any backslashes, "|" gets one backslash more.

The mask marks the ids of what the assistant says. It is the running sum of a list that has 1 where
such a text begins and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.token_files import encoded_texts

CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNT_ROLE = "assistant"
#: Turns that are assembled at once; longer conversations come in several parts.
TURNS = 1024


def _loaded(path: str):
    """The tokenizer, which takes its own special strings in a text for ordinary text, and the first reserved id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, tokenizer.get_vocab_size()


def escaped(texts: pa.Array) -> pa.Array:
    """Texts without control strings."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescaped(texts: pa.Array) -> pa.Array:
    """The reverse of ``escaped``."""
    return pc.replace_substring_regex(texts, r"<\\(\\*)\|", r"<\1|")


def _assembled(roles: pa.Array, texts: pa.Array, tokenizer, reserved: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of the turns one after the other, their loss mask, and where each turn begins."""
    n = len(roles)
    segments = pa.concat_arrays([roles, texts]).take(pa.array(np.arange(2 * n).reshape(2, n).T.ravel()))
    ids, ends = encoded_texts(escaped(segments), tokenizer, [], None)
    starts, middles, stops = ends[:-1:2], ends[1::2], ends[2::2]
    ids = np.insert(ids.astype(np.int32), np.column_stack([starts, middles, stops]).ravel(), np.tile(np.arange(3, dtype=np.int32) + reserved, n))
    before = 3 * np.arange(n)  # reserved ids of earlier turns
    learnt = pc.equal(roles, LEARNT_ROLE).to_numpy(zero_copy_only=False)
    steps = np.zeros(len(ids) + 1, np.int32)
    np.add.at(steps, (middles + before + 2)[learnt], 1)
    np.add.at(steps, (stops + before + 2)[learnt], -1)
    return ids, np.cumsum(steps[:-1]) > 0, starts + before


def _formatted(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Parts of conversations from sorted turns."""
    tokenizer, reserved = _loaded(path)
    open_id, part = (), 0
    for whole in batches:
        for at in range(0, whole.num_rows, TURNS):
            batch = whole.slice(at, TURNS)
            roles, texts = (pc.fill_null(batch.column(c).cast(pa.large_string()), "") for c in ("role", "text"))
            ids, loss, turns = _assembled(roles, texts, tokenizer, reserved)
            owners = batch.column("conv_id").to_pylist()
            first = [i for i, owner in enumerate(owners) if not i or owner != owners[i - 1]]
            part = part + 1 if open_id == (owners[0],) else 0
            parts = [part] + [0] * (len(first) - 1)
            open_id, part = (owners[-1],), parts[-1]
            bounds = pa.array(np.append(turns[first], len(ids)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (ids, loss)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([owners[i] for i in first], pa.int64()), pa.array(parts, pa.int32()), *lists], ["conv_id", "part", "ids", "loss"]
            )


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids and loss mask of every conversation (conv_id, turn, role, text): conv_id, part, ids, loss.

    ``tokenizer`` is the file of a byte-level BPE of the tokenizers library, readable on every
    executor. Turns follow each other by ``turn``, null last, then by role and text; repeated rows are
    turns of their own. Null roles and texts are empty, and turns without a conv_id make one
    conversation. A conversation is one row unless it is long: then its parts, whole turns each, are
    numbered from 0. Texts are shuffled once; a task assembles its conversations as a stream, so that
    even one that holds most turns of the table takes little memory. Parts leave in order.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    schema = "conv_id long, part int, ids array<int>, loss array<boolean>"
    return ordered.select("conv_id", "role", "text").mapInArrow(lambda batches: _formatted(batches, tokenizer), schema)


def read_turns(ids: np.ndarray, loss: np.ndarray, tokenizer, reserved: int) -> tuple[list[str], list[str], list[str], int]:
    """What token ids say: role, text and learnt text of each turn, and the length of it all as plain text."""
    starts, middles, stops = np.flatnonzero(ids >= reserved).reshape(-1, 3).T
    segments = [ids[a + 1 : b] for a, b in zip(starts, middles)] + [ids[a + 1 : b] for a, b in zip(middles, stops)]
    segments += [ids[a + 1 : b][loss[a + 1 : b]] for a, b in zip(middles, stops)]
    written = pa.array(tokenizer.decode_batch([own.tolist() for own in segments], skip_special_tokens=False), pa.large_string())
    n = len(starts)
    length = (pc.sum(pc.utf8_length(written[: 2 * n])).as_py() or 0) + n * sum(map(len, CONTROLS))
    plain = unescaped(written).to_pylist()
    return plain[:n], plain[n : 2 * n], plain[2 * n :], length


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """A row for each conversation from its parts, which follow each other."""
    tokenizer, reserved = _loaded(path)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now: list | None = None

    def closed(rows: list[list]) -> pa.RecordBatch:
        done = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds)], names)

    for batch in batches:
        done = []
        for conv_id, part, ids, loss in zip(*(batch.column(c) for c in ("conv_id", "part", "ids", "loss"))):
            if part.as_py() == 0:
                done += [now] if now else []
                now = [conv_id.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            ids, loss = (x.values.to_numpy(zero_copy_only=False) for x in (ids, loss))
            roles, texts, learnt, length = read_turns(ids, loss, tokenizer, reserved)
            for role, text, own in zip(roles, texts, learnt):
                now[2].update(f"{role}\n{text}\n".encode())
                now[4].update(own.encode())
                now[3] += len(own)
            now[1] += len(roles)
            now[5] += length
        yield closed(done)
    yield closed([now] if now else [])


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read formatted conversations back: what their turns and their learnt texts are, as lengths and checksums.

    Takes the result of ``format_conversations`` as it is, with the parts of each conversation in
    order. Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (of all text under the mask), formatted_chars (as plain text).
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(lambda batches: _digests(batches, tokenizer), schema)
