"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if each token, and each adjacent pair, is the encoding
of its own bytes. Every prefix of an encoding is therefore an encoding, and each byte prefix has exactly one valid last
token: the one that forms a valid pair with the last token of the prefix before it. Storing these last tokens lets us
recover an encoding by backtracking, process only new positions on append, and re-encode only the pieces near an edit.
"""

import base64
import gc
import os
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    to_list_array,
    flatten_strings,
    flatten_lists,
    rebatch_by_text_size,
)
from millrace.llm.corpus import text_or_empty

# Pre-tokenization pattern for the rank files. Each match (a "piece") is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Number of characters after a piece that can affect where its match ends.
_LOOKAHEAD = 2
# UTF-8 lead bytes of whitespace characters. A space followed by any other byte always starts a piece.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3"))
_BYTES_PER_BATCH = 1024 * 1024
_MAX_CACHE_ENTRIES = 250_000
_MAX_CACHED_PIECE_LENGTH = 64

Ranks = dict[bytes, int]


def read_ranks(file_name: str, directory: str | None = None) -> Ranks:
    """Read one base64 token and its rank per line. ``directory`` is a local path, defaulting to ``TOKENIZER_DIR``."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{file_name} lacks a token for some byte.")
    return ranks


def _cache_put(cache: dict, key: object, value: object) -> None:
    """Cache a value. A full cache is cleared first to bound memory use."""
    if len(cache) >= _MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value


class PrefixEncoder:
    """BPE encoder and decoder backed by a table of merge ranks, which are also the token ids."""

    def __init__(self, ranks: Ranks) -> None:
        self.splitter = regex.compile(SPLIT_PATTERN)
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._token_array = pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1)), pa.binary()
        )
        # Map every token suffix to its rank, or to -1 if the suffix is not itself a token.
        self._endings = {
            token[start:]: -1 for token in ranks for start in range(1, len(token))
        } | ranks
        self._growth: dict[int, list[tuple[bytes, bytes, float]]] = {}
        self._valid_pairs: dict[tuple[int, int], bool] = {}
        self._piece_ids: dict[str, bytes] = {}

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids."""
        return np.frombuffer(self._encode_part(text), "<i4").tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        """Decode token ids to bytes. An unknown id raises ``KeyError``."""
        return b"".join(map(self._tokens.__getitem__, ids))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts, splitting them before words and encoding each distinct part once."""
        data, offsets = flatten_strings(texts.fill_null(""))
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_array = parts.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed, part_offsets = flatten_strings(
            pa.array(list(map(self._encode_part, distinct)), pa.binary()).take(
                dict_array.indices
            )
        )
        return to_list_array(
            packed.view("<i4"), part_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode a batch of token id lists to bytes. An unknown id raises ``IndexError``."""
        ids, offsets = flatten_lists(id_lists.fill_null([]))
        tokens = self._token_array.take(ids)
        if tokens.null_count:
            raise IndexError("A token id is not in the vocabulary.")
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def last_tokens(self, piece: bytes, cached: Iterable[int] = ()) -> list[int]:
        """Return the last token of each non-empty prefix of a piece, resuming from the ``cached`` results."""
        last_ids = list(cached)
        suffix_ranks = self._endings
        valid_pairs = self._valid_pairs
        for end in range(len(last_ids) + 1, len(piece) + 1):
            for start in range(end - 1, 0, -1):
                if (token := suffix_ranks[piece[start:end]]) < 0:
                    continue
                if (
                    is_valid := valid_pairs.get(pair := (last_ids[start - 1], token))
                ) is None:
                    _cache_put(valid_pairs, pair, is_valid := self._is_valid_pair(pair))
                if is_valid:
                    break
            else:
                token = suffix_ranks[piece[:end]]
            last_ids.append(token)
        return last_ids

    def read_off(self, piece: bytes, last_ids: list[int]) -> tuple[int, ...]:
        """Backtrack through ``last_tokens`` to get a piece's ids. A piece in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return (self._ranks[piece],)
        ids, end = [], len(piece)
        while end:
            ids.append(last_ids[end - 1])
            end -= len(self._tokens[ids[-1]])
        return tuple(reversed(ids))

    def _encode_part(self, text: str) -> bytes:
        return self._piece_ids.get(text) or b"".join(
            map(self._encode_piece, self.splitter.findall(text))
        )

    def _encode_piece(self, piece: str) -> bytes:
        """Encode a piece as packed 32-bit ids, which use less cache memory than a tuple."""
        if not (packed := self._piece_ids.get(piece)):
            data = piece.encode()
            ids = self.read_off(data, self.last_tokens(data))
            packed = struct.pack(f"<{len(ids)}i", *ids)
            if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
                _cache_put(self._piece_ids, piece, packed)
        return packed

    def _is_valid_pair(self, pair: tuple[int, int]) -> bool:
        """Return whether two adjacent tokens both complete their merges before any merge crosses their boundary."""
        left, right = map(self._growth_of, pair)
        if right[-1][0] != self._tokens[pair[1]]:
            return False
        i = j = 0
        while True:
            (_, tail, left_rank), (head, _, right_rank) = left[i], right[j]
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)

    def _growth_of(self, token: int) -> list[tuple[bytes, bytes, float]]:
        """Return a token's merge history as one (first part, last part, next merge rank) tuple per step."""
        if token not in self._growth:
            parts = [bytes([byte]) for byte in self._tokens[token]]
            steps = []
            while not steps or steps[-1][2] < inf:
                merges = (
                    (self._ranks.get(parts[i] + parts[i + 1], inf), i)
                    for i in range(len(parts) - 1)
                )
                rank, index = min(merges, default=(inf, 0))
                steps.append((parts[0], parts[-1], rank))
                parts[index : index + 2] = [b"".join(parts[index : index + 2])]
            self._growth[token] = steps
        return self._growth[token]


class EditableEncoding:
    """An incrementally encoded text. Per-piece last-token tables keep ``ids`` exact across appends and edits."""

    def __init__(self, encoder: PrefixEncoder, text: str = "") -> None:
        self._encoder = encoder
        self._pieces: list[str] = []
        self._last: list[list[int]] = []
        self.text = ""
        self.append(text)

    def ids(self) -> list[int]:
        """Return the token ids of the current text."""
        return list(
            chain.from_iterable(
                map(self._encoder.read_off, map(str.encode, self._pieces), self._last)
            )
        )

    def append(self, text: str) -> int:
        """Append text; see ``replace``."""
        return self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> int:
        """Replace the characters in ``[start, end)`` with ``text``. Return the number of bytes re-encoded."""
        if not 0 <= start <= end <= len(self.text):
            raise ValueError(
                f"Characters {start} to {end} are not within a text of {len(self.text)}."
            )
        boundaries = list(accumulate(map(len, self._pieces), initial=0))
        start_piece = max(bisect_right(boundaries, start - _LOOKAHEAD) - 1, 0)
        end_piece = len(self._pieces)
        self.text = self.text[:start] + text + self.text[end:]
        pieces, tables, reencoded_bytes = [], [], 0
        for index, match in enumerate(
            self._encoder.splitter.finditer(self.text, boundaries[start_piece]),
            start_piece,
        ):
            data = match[0].encode()
            cached = self._known_prefixes(index, data)
            pieces.append(match[0])
            tables.append(self._encoder.last_tokens(data, cached))
            reencoded_bytes += len(data) - len(cached)
            # Once a piece ends on an existing boundary past the edit, all later pieces are unchanged.
            old_end = match.end() - len(text) + end - start
            if (
                old_end >= end
                and boundaries[boundary_index := bisect_left(boundaries, old_end)]
                == old_end
            ):
                end_piece = boundary_index
                break
        self._pieces[start_piece:end_piece], self._last[start_piece:end_piece] = (
            pieces,
            tables,
        )
        return reencoded_bytes

    def _known_prefixes(self, index: int, data: bytes) -> list[int]:
        if index >= len(self._pieces):
            return []
        return self._last[index][
            : len(os.path.commonprefix([self._pieces[index].encode(), data]))
        ]


class Tokenizer:
    """Column expressions for encoding and decoding. The vocabulary is broadcast and no shuffle is needed."""

    def __init__(self, spark: SparkSession, ranks: Ranks) -> None:
        self.ranks = spark.sparkContext.broadcast(ranks)

    def encode(self, text: Column) -> Column:
        """Encode a text column as token ids. Null yields an empty array."""
        return self._expression(PrefixEncoder.encode_all, "array<int>", text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null yields empty bytes. A slice of an encoding may not be valid UTF-8."""
        return self._expression(PrefixEncoder.decode_all, "binary", ids)

    def encode_revisions(self, text: Column, edits: Column) -> Column:
        """Apply ``edits`` (structs of ``start``, ``end`` and ``text``) in order, returning the token ids after each."""
        return self._expression(_encode_revisions, "array<array<int>>", text, edits)

    def _expression(
        self, function: Callable[..., pa.Array], data_type: str, *columns: Column
    ) -> Column:
        ranks = self.ranks

        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = PrefixEncoder(ranks.value)
            return (function(encoder, *arguments.flatten()) for arguments in batches)

        return F.arrow_udf(apply, data_type)(F.struct(*columns))


def _encode_revisions(
    encoder: PrefixEncoder, texts: pa.Array, edits: pa.Array
) -> pa.Array:
    histories = []
    for text, text_edits in zip(texts.to_pylist(), edits.to_pylist(), strict=True):
        encoding = EditableEncoding(encoder, text or "")
        histories.append([])
        for edit in text_edits or ():
            encoding.replace(edit["start"], edit["end"], edit["text"] or "")
            histories[-1].append(encoding.ids())
    return pa.array(histories, pa.list_(pa.list_(pa.int32())))


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )


def encode_documents(
    documents: DataFrame, tokenizer: Tokenizer, *, packed: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the round-trip ``decoded`` bytes.

    There are no special tokens. With ``packed``, ids are returned as bytes in the little-endian 32-bit format that
    trainers memory-map. Each task runs in a single Python worker, and its caches are released when the task ends.

    A null or empty text has no tokens. Duplicate rows and rows with a null id are encoded normally. Runtime is
    linear in text length, even for a single long piece. Invalid UTF-8 is replaced with U+FFFD.
    """
    ranks = tokenizer.ranks

    def encode_and_decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(ranks.value)
        for batch in rebatch_by_text_size(batches, size=_BYTES_PER_BATCH):
            ids = encoder.encode_all(batch["text"])
            counts = pc.list_value_length(ids).cast(pa.int64())
            columns = [
                batch["doc_id"],
                _pack_token_ids(ids) if packed else ids,
                counts,
                encoder.decode_all(ids),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "token_ids", "n_tokens", "decoded"]
            )
        # The worker outlives the task and would otherwise hold this memory while other stages need it.
        del encoder
        gc.collect()
        pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = f"doc_id long, token_ids {'binary' if packed else 'array<int>'}, n_tokens long, decoded binary"
    return texts.mapInArrow(encode_and_decode, schema)
