"""Packing of tokenized documents into training sequences of one length.

First-fit decreasing: the longest document first, each into the first sequence with room. A
tournament tree over the free room of all sequences finds that sequence in a few steps. Documents
are dealt at random into groups of a bounded size that are packed independently, so that packing
neither needs all lengths in one place nor suffers from sorted or grouped input.
"""

from __future__ import annotations

import json
from array import array
import os
import re
import zlib
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text in a group, on average: some thousand documents and over a thousand sequences.
GROUP_BYTES = 8 << 20
#: Words whose ids a task remembers, at some 200 bytes each.
CACHED_WORDS = 600_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Rooms:
    """Free room of sequences in a tournament tree: every node holds the most of the two below."""

    def __init__(self, count: int, room: int):
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take `size` from the first sequence that has it, and return its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        most[node] -= size
        place = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return place


def pack_lengths(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of at most `size` tokens as lists of (document, start, length).

    A document longer than a sequence fills whole ones first; its rest is packed like a short
    document. At the end the emptiest sequences are cut up to fill the room left in the others,
    so that all but one are full.
    """
    full = [[(d, start, size)] for d, n in enumerate(lengths) for start in range(0, n - size + 1, size)]
    rests = sorted(((n % size, d) for d, n in enumerate(lengths) if n % size), key=lambda x: (-x[0], x[1]))
    rooms, open_ = Rooms(len(rests), size), {}
    for n, d in rests:
        open_.setdefault(rooms.place(n), []).append((d, lengths[d] - n, n))
    bins = sorted(open_.values(), key=lambda pieces: -sum(p[2] for p in pieces))
    filled, last = [sum(p[2] for p in pieces) for pieces in bins], len(bins) - 1
    for i, pieces in enumerate(bins):
        while i < last and filled[i] < size:
            d, start, n = bins[last].pop()
            taken = min(n, size - filled[i])
            pieces.append((d, start, taken))
            filled[i] += taken
            if taken < n:
                bins[last].append((d, start + taken, n - taken))
            last -= not bins[last]
    return full + [pieces for pieces in bins if pieces]


class WordTokenizer:
    """Token ids of texts, by a tokenizer that ignores case and white space and splits punctuation off words.

    So a word's ids are those of its lower-case form without the closing marks, and then those of
    the marks. Each of the two is tokenized once and remembered. Special tokens do depend on case, so a text
    with anything like one is tokenized as a whole.

    Most different words of a large corpus are rare. So only words that return soon are remembered for long: once there are
    too many, those that were not needed since the last time are forgotten.
    """

    MARKS = b".,;:!?|&%$#*"

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.older = Tokenizer.from_str(definition), {}, {}
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Whether a token ends a word, by its id.
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # What all special tokens begin with, whatever the case; few texts hold it.
        self.opening = re.match(r"[^a-z]*", os.path.commonprefix(self.special))[0]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        whole = [self.opening in text and any(token in text.lower() for token in self.special) for text in texts]
        plain = iter(self._ids_by_word([text for text, special in zip(texts, whole, strict=True) if not special]))
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4") if special else next(plain) for text, special in zip(texts, whole, strict=True)]

    def _encoded(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Words of letters alone go as one text, which takes far less time, and are told apart by the tokens that end a word."""
        letters = [word for word in words if word.isalpha()]
        together = self._texts_ids([" ".join(letters)])[0] if letters else b""
        ends = np.flatnonzero(self.closing[np.frombuffer(together, "<u4")]) * 4 + 4
        if len(ends) != len(letters):
            return self._texts_ids(words)
        apart = (together[begin:end] for begin, end in pairwise([0, *ends.tolist()]))
        others = iter(self._texts_ids([word for word in words if not word.isalpha()]))
        return [next(apart if word.isalpha() else others) for word in words]

    def _texts_ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", encoded.ids).tobytes() for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_by_word(self, texts: list[str]) -> list[np.ndarray]:
        # Texts are split at ASCII white space only, and only ASCII letters change case. Each different word is then looked up once.
        split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string())))
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS // 2:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = {w for w in different if w not in known}
        known.update({w: older[w] for w in new if w in older})
        new.difference_update(known)
        parts = {w: (core, w[len(core):]) for w in new if (core := w.rstrip(self.MARKS)) and core.decode()[-1].isalpha()}
        whole = iter({p for w in new for p in parts.get(w, (w,)) if p not in known})
        while some := list(islice(whole, 5_000)):
            known.update(zip(some, self._encoded([w.decode() for w in some]), strict=True))
        known.update({w: known[core] + known[marks] for w, (core, marks) in parts.items() if marks})
        found = [known[w] for w in different]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32) // 4
        ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<u4")).take(words.indices)
        values, begins = ids.values.to_numpy(), ids.offsets.to_numpy()[split.offsets.to_numpy()]
        return [values[begin:end] for begin, end in pairwise(begins)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, which later tasks find with the words it knows.

    It uses one thread, as the other cores have tasks of their own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every document into sequences of at most `size` tokens; one row per piece.

    `tokenizer` is the definition (JSON text) of a tokenizer as WordTokenizer needs it. Each
    document's ids are followed by `end_id`; a null or empty text has only that. Returns doc_id,
    start (the document's ids before the piece), length, ids_crc32 (of the piece's ids as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset, the place in the
    sequence. Repeated rows are packed one by one; other columns of `docs` are ignored.
    """
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    def run(key: tuple, group: pa.Table) -> pa.Table:
        words, ids = word_tokenizer(tokenizer), []
        for batch in group.select(["text"]).to_batches(max_chunksize=2_000):
            ids += words.ids([text or "" for text in batch.column("text").to_pylist()])
        ids = [np.append(x, np.uint32(end_id)).astype("<u4") for x in ids]
        doc_ids = group.column("doc_id").to_pylist()
        rows = []
        for number, pieces in enumerate(pack_lengths([len(x) for x in ids], size)):
            offset = 0
            for d, start, n in pieces:
                rows.append((doc_ids[d], start, n, zlib.crc32(ids[d][start : start + n]), len(ids[d]), (key[0].as_py() << 32) + number, offset))
                offset += n
        names = [column.split()[0] for column in PIECES.split(", ")]
        return pa.table([pa.array(column, pa.int64()) for column in zip(*rows, strict=True)], names)

    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group")
    return docs.select(F.col("doc_id").cast("long"), "text", group).groupBy("group").applyInArrow(run, PIECES)


def tokenizer_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return json.dumps(json.load(f))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table packed into sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_definition())
