"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Both tokenizers cut the same bytes.  Two tokens are linked where their byte ranges overlap,
and a group is a stretch of text at whose ends both have a boundary.  Groups are found by
pointer jumping: every token points to the overlapping token that reaches farthest right, and
doubling the pointers leads all tokens of a group to its last one in a few steps.

Neither tokenizer joins a word to the white space behind it, so a text is cut into segments
of white space and a word, and each different segment of a block of texts is aligned once.
How often two ids are linked is counted over the whole corpus.  Each block then gets the
counts of its own links only, so what a task holds does not grow with the corpus.

Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens.  Every row is
counted, repeated ones too.  Other columns are not read.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhire.llm.common import read_table
from tallyhire.llm.word_runs import text_slices
from tallyhire.sources.workspace import materialize, new_run_dir

#: A block ends with the text that brings it to so many different segments or so many in all.
DIFFERENT_SEGMENTS, BLOCK_SEGMENTS = 120_000, 1_500_000
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # as a set of a pattern
MARK = "\u2581"  # stands for a space in pieces
#: How byte-level vocabularies cut texts before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAMPLE = " Don't 12,5  words\n\n\tWörter ÉTÉ... 漢字 <|endoftext|>\x00 \u3000 x"


def _letter_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenizerPair:
    """A byte-level tokenizer (first) and one of pieces that puts a space in front (second)."""

    _loaded: dict[tuple[str, str], "TokenizerPair"] = {}

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        slow, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        slow.encode_special_tokens = True  # their strings in a text are ordinary text
        letters = _letter_bytes()
        entries = [slow.id_to_token(i) or "" for i in range(slow.get_vocab_size())]
        self.first_bytes = [bytes(letters[c] for c in e) if all(c in letters for c in e) else e.encode() for e in entries]
        self.first = lambda text: slow.encode(text, add_special_tokens=False).ids
        # ids in the order of merges are all that a faster encoder needs
        special = slow.get_added_tokens_decoder()
        ranks = {e: i for i, e in enumerate(self.first_bytes) if i not in special}
        fast = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        if all(bytes([b]) in ranks for b in range(256)) and fast.encode_ordinary(_SAMPLE) == self.first(_SAMPLE):
            self.first = fast.encode_ordinary
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(MARK, " ").encode() for p in pieces]
        self.sizes = [np.array([len(x) for x in own], np.int64) for own in (self.first_bytes, self.second_bytes)]
        self.lone_space = pieces.index(MARK)
        # white space that a piece may hold behind something else doesn't begin a segment
        glued = "".join({c for p in pieces for c in re.findall(f"(?<=.)[{WHITE}]", p, re.S)})
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
            self.segments = re.compile("(?s).+")
        elif glued:
            self.segments = re.compile(f"[{WHITE}]*[^{WHITE}]+(?:[{re.escape(glued)}][{WHITE}]*[^{WHITE}]*)*|[{WHITE}]+")
        else:
            self.segments = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

    @classmethod
    def of(cls, first: str, second: str) -> "TokenizerPair":
        """One pair per worker process."""
        if (first, second) not in cls._loaded:
            cls._loaded[first, second] = cls(first, second)
        return cls._loaded[first, second]

    def encode(self, segments: list[str]) -> tuple[list[int], list[int]]:
        """The ids of segments from both tokenizers, each for all segments together.

        Both are empty where the bytes of the tokens are not those of the segments.
        """
        text = "".join(segments)
        one = self.first(text)
        # the second puts a space in front of any text but an empty one; a segment without it gives it back
        two = self.second.encode(text[1:]) if text[0] == " " else self.second.encode(text)
        if text == " ":
            two = [self.lone_space]
        elif text[0] != " ":
            two = two[1:] if two[:1] == [self.lone_space] else []
        same = b"".join([self.first_bytes[t] for t in one]) == b"".join([self.second_bytes[t] for t in two]) == text.encode()
        return (one, two) if same else ([], [])


def last_of_group(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sequences the first-sequence token that ends its group.

    Takes the byte offsets at which the tokens end; both sequences cover the same bytes.
    """
    n = len(first_ends)
    reach = np.searchsorted(second_ends, first_ends)
    farther = second_ends[reach] > first_ends if n else reach > 0
    points_to = np.r_[np.where(farther, n + reach, np.arange(n)), np.searchsorted(first_ends, second_ends)]
    while True:
        doubled = points_to[points_to]
        if (doubled == points_to).all():
            return points_to[:n], points_to[n:]
        points_to = doubled


class _Numbers(dict):
    """Numbers keys in the order of their first use."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class _Block:
    """The different segments of some texts, their alignment and how often each occurs."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers = tokenizers
        self.known = _Numbers()
        self.sizes: list[np.ndarray] = []  # tokens of both, groups and links of each segment
        self.links: list[np.ndarray] = []
        self.begins: list[np.ndarray] = []  # which links begin a token of the first (1) and of the second (2)
        self.total = 0

    def add(self, texts: list[str | None]) -> list[np.ndarray]:
        """The segments of each text, by number."""
        cut, number, known = self.tokenizers.segments.findall, self.known.__getitem__, len(self.known)
        segments = [cut(" " + t) if t else [] for t in texts]
        numbers = [np.fromiter(map(number, own), np.int32, len(own)) for own in segments]
        missing = list(islice(self.known, known, None))
        for i in range(0, len(missing), 2_000):
            self._align(missing[i:i + 2_000])
        self.total += sum(map(len, numbers))
        return numbers

    def _align(self, segments: list[str]) -> None:
        """Align segments together; halve them until those whose bytes change stand alone."""
        # white space at an end would join that of the next segment
        if len(segments) > 1 and any(s[-1].isspace() for s in segments[:-1]):
            one, two = [], []
        else:
            one, two = (np.array(x, np.int64) for x in self.tokenizers.encode(segments))
        if not len(one):
            if len(segments) == 1:
                self.sizes.append(np.zeros((1, 4), np.int64))
            else:
                self._align(segments[:len(segments) // 2])
                self._align(segments[len(segments) // 2:])
            return
        end_one, end_two = (np.cumsum(own[x]) for own, x in zip(self.tokenizers.sizes, (one, two)))
        final = np.unique(last_of_group(end_one, end_two)[0])
        cuts = np.sort(np.r_[end_one, end_two])
        cuts = cuts[np.r_[True, cuts[1:] > cuts[:-1]]]  # between two neighbouring cuts lies one link
        at_one, at_two = np.searchsorted(end_one, cuts), np.searchsorted(end_two, cuts)
        self.links.append((two[at_two] << 32) | one[at_one])
        self.begins.append(np.r_[3, (np.diff(at_one) > 0) + 2 * (np.diff(at_two) > 0)])
        ends = np.cumsum([len(s.encode()) for s in segments])
        self.sizes.append(np.diff(np.c_[[np.searchsorted(e, ends, "right") for e in (end_one, end_two, end_one[final], cuts)]], prepend=0).T)

    def rows(self, block: int, ids: list[pa.Array], numbers: list[np.ndarray], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """A row per text, and one with the segments and links of all."""
        sizes = np.concatenate(self.sizes or [np.zeros((0, 4), np.int64)])
        changed = sizes[:, 0] == 0
        numbers = [x if not changed[x].any() else x[:0] for x in numbers]
        sums = np.array([sizes[x].sum(axis=0) for x in numbers], np.int64).reshape(-1, 4)
        times = np.repeat(np.bincount(np.concatenate([*numbers, np.empty(0, np.int32)]), minlength=len(sizes)), sizes[:, 3])
        pairs, link = np.unique(np.concatenate(self.links or [np.empty(0, np.int64)]), return_inverse=True)
        columns = dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, sums.T)))
        texts = {"id": pa.concat_arrays(ids), "segments": pa.array(map(_packed, numbers), pa.binary())} | columns
        begins = np.concatenate(self.begins or [np.empty(0, np.int64)])
        whole = {"link_ends": [_packed(np.cumsum(sizes[:, 3]))], "links": [_packed(link * 4 + begins)],
                 "pairs": [pairs], "times": [np.bincount(link, times, len(pairs)).astype(np.int64)]}
        for n, own in ((len(numbers), texts), (1, whole)):
            own = {"block": [block] * n} | own
            yield pa.record_batch([own[f.name] if isinstance(own.get(f.name), pa.Array) else pa.array(own.get(f.name, [None] * n), f.type)
                                   for f in schema], schema=schema)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^31, compressed; their high bytes, which hold little, stand together."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _written_groups(pairs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[str]:
    """The groups of each segment as text, from the ids that its links join and the tokens that begin with them."""
    group = np.cumsum(begins == 3)
    n_groups = int(group[-1]) if len(group) else 0
    words, stops = [], []
    for flag, ids in ((1, pairs & 0xFFFFFFFF), (2, pairs >> 32)):
        new = begins & flag > 0
        words.append(list(map(str, ids[new].tolist())))
        stops.append(np.cumsum(np.bincount(group[new] - 1, minlength=n_groups)).tolist())
    texts, a, b = [], 0, 0
    for i, j in zip(*stops):
        texts.append(f"{words[0][a] if i == a + 1 else ','.join(words[0][a:i])}|{words[1][b] if j == b + 1 else ','.join(words[1][b:j])}")
        a, b = i, j
    bounds = np.r_[0, group][np.r_[0, ends]].tolist()
    return [";".join(texts[i:j]) for i, j in zip(bounds, bounds[1:])]


def _score(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of each text's links, and write out its groups."""
    whole = texts.filter(pc.is_valid(texts.column("links"))).to_pylist()[0]
    texts = texts.filter(pc.is_null(texts.column("links")))
    found = found.sort_by("pair")  # links hold places in this order
    links, ends = _unpacked(whole["links"]), _unpacked(whole["link_ends"])
    link, begins = links >> 2, links & 3
    sums = [np.diff(np.r_[0, np.cumsum(found.column(c).to_numpy()[link])][np.r_[0, ends]]) for c in ("best", "n")]
    part = _written_groups(found.column("pair").to_numpy()[link], begins, ends).__getitem__
    numbers = [_unpacked(x) for x in texts.column("segments").to_pylist()]
    out = texts.select(["id", "n_a", "n_b", "n_groups", "n_links"])
    for name, of_segment in zip(("n_best", "count_sum"), sums):
        out = out.append_column(name, pa.array([int(of_segment[x].sum()) for x in numbers], pa.int64()))
    written = [pa.array([";".join(map(part, x.tolist())) for x in numbers[i:i + 500]], pa.string()) for i in range(0, len(numbers), 500)]
    return out.append_column("groups", pa.chunked_array(written, pa.string()))


def align_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, numbers of tokens, groups and links, `n_best`, `count_sum` and `groups`.

    `first` is a file of the `tokenizers` library, `second` one of `sentencepiece`.  A link's
    count is how many links of the corpus join the same two ids; `n_best` are the links whose
    count is the highest of their second id.  `groups` is written as `a1,a2|b1;a3|b2,b3`.
    """
    field = T.StructField
    numbers = [field(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
    own = [field("id", docs.schema[id_col].dataType), *numbers]
    schema = T.StructType([
        field("block", T.LongType()), *own, field("segments", T.BinaryType()),
        field("link_ends", T.BinaryType()), field("links", T.BinaryType()),
        field("pairs", T.ArrayType(T.LongType())), field("times", T.ArrayType(T.LongType()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, number, block = to_arrow_schema(schema), TaskContext.get().partitionId() << 32, None
        for batch in batches:
            for part in text_slices(batch):
                if block is None:
                    block, ids, segments = _Block(TokenizerPair.of(first, second)), [], []
                ids.append(part.column("id"))
                segments += block.add(part.column("text").to_pylist())
                if len(block.known) > DIFFERENT_SEGMENTS or block.total > BLOCK_SEGMENTS:
                    yield from block.rows(number, ids, segments, arrow)
                    number, block = number + 1, None
        if block is not None:
            yield from block.rows(number, ids, segments, arrow)

    blocks = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(align, schema),
                         new_run_dir(docs.sparkSession, "alignment"))
    pairs = blocks.where(F.col("pairs").isNotNull()).select(F.col("block").alias("asked_by"), F.explode(F.arrays_zip("pairs", "times")).alias("pair"))
    # a pair has one row per block, however often its tokens meet
    counts = pairs.select("asked_by", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times")).select(
        "asked_by", "pair", F.shiftright("pair", 32).alias("b"), F.sum("times").over(Window.partitionBy("pair")).alias("n"))
    # one row per id of the second vocabulary
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    found = counts.join(F.broadcast(highest), "b").select("asked_by", "pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    result = T.StructType([*own, field("n_best", T.LongType()), field("count_sum", T.LongType()), field("groups", T.StringType())])
    return (blocks.drop("pairs", "times").groupBy("block").cogroup(found.groupBy("asked_by")).applyInArrow(_score, result)
            .withColumnRenamed("id", id_col))


def align_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignment of every document between a byte-level and a piece tokenizer."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                           os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
