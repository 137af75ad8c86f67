"""Sampled SentencePiece segmentations, distinct for each text, and their decoding.

A text's segmentations are the paths through a lattice of vocabulary pieces.
Giving each path its log-probability plus Gumbel noise and taking the k largest
draws k different paths without replacement.  The paths are too many to list,
so the search runs over sets of them: a set's best perturbed score can be drawn
from its total probability alone.  Taking the set with the best score fixes one
path in it; what remains of the set falls into one smaller set for each place
where another path could have turned off.  This is an A* search whose
estimates are exact, so every step yields a sample.

``log_inclusion`` is the log of the probability that a path is among the k
samples, given the (k+1)-th score.  Its inverse weights samples without bias.

Randomness comes from the row key and seed alone.  Pieces never cross a space
that follows other characters, or a line feed.  Characters without a piece
become byte pieces, so decoding gives back the text exactly.

Defined results: a null text has null samples; an empty one has one sample, the
single piece of the leading space.  A text with fewer than k segmentations gets
all of them.  Rows with equal keys and texts get equal samples; a null key is a
key of its own.  All other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

_SPACE_MARK = 0x2581
_STEP = np.uint64(0x9E3779B97F4A7C15)  # multiplier of the prefix hashes
_UNIT = 1 << 40  # probabilities are counted in parts of this
_LOG_UNIT = 1 << 30  # and their logarithms in parts of this
#: Characters whose lattices are built together, and pieces decoded together.
_BATCH = 250_000

_SAMPLES = ArrayType(
    StructType(
        [StructField("pieces", ArrayType(IntegerType()))]
        + [StructField(name, DoubleType()) for name in ("log_prob", "score", "log_inclusion")]
    )
)


def _portions(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """First row and number of rows to work on together, so that their sizes stay small in all."""
    upto, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(upto):
        before = upto[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(upto, before + _BATCH)))
        yield at, end - at
        at = end


class Vocabulary:
    """Pieces of a SentencePiece model with log-probabilities, indexed by their prefixes."""

    def __init__(self, model: bytes, sharpness: float = 1.0):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        self.bytes: list[bytes] = [b""] * n
        self.of_byte = np.zeros(256, dtype=np.int32)
        prefixes: dict[int, int] = {}
        self.longest = 1
        scores = np.array([sp.get_score(i) for i in range(n)])
        if scores.min() < -1000:  # a BPE model scores by merge rank: take Zipf's law for its pieces
            ranks = np.where(scores > -1e8, 2 - scores, n)
            scores = -np.log(ranks) - np.log(np.log(n))
        for i in range(n):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.of_byte[int(piece[3:-1], 16)], self.bytes[i] = i, bytes([int(piece[3:-1], 16)])
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                self.bytes[i] = piece.replace("▁", " ").encode()
                key = 0
                for char in piece:
                    key = (key + ord(char) + 1) * int(_STEP) % (1 << 64)
                    prefixes.setdefault(key, -1)
                prefixes[key] = i
                self.longest = max(self.longest, len(piece))
        self.keys = np.array([*sorted(prefixes), (1 << 64) - 1], dtype=np.uint64)
        self.ids = np.array([*(prefixes[k] for k in self.keys[:-1].tolist()), -2])
        self.spelled = pa.array(self.bytes, pa.large_binary())
        # The leading bits of a key tell where its neighbours begin in the sorted keys.
        self.near = np.searchsorted(self.keys, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        self.scores = scores * sharpness
        self.byte_score = (scores.min() - 5) * sharpness

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each key, -1 for a mere prefix of pieces and -2 for anything else."""
        place = self.near[(keys >> np.uint64(46)).astype(np.int64)]
        further = np.flatnonzero(self.keys[place] < keys)
        while len(further):
            place[further] += 1
            further = further[self.keys[place[further]] < keys[further]]
        return np.where(self.keys[place] == keys, self.ids[place], -2)

    def decode(self, pieces: pa.ListArray) -> pa.Array:
        """The text of each array of piece ids, without the space that begins every segmented text."""
        sizes = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy()
        return pa.concat_arrays([pa.array([], pa.string()), *(self._decoded(pieces.slice(at, n)) for at, n in _portions(sizes))])

    def _decoded(self, pieces: pa.ListArray) -> pa.Array:
        # Taken one after the other, the pieces' bytes are the texts; only the ends have to be found.
        spelled = self.spelled.take(pieces.flatten())
        sizes = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(), dtype=np.int64)))
        at = np.frombuffer(spelled.buffers()[1], dtype=np.int64)[sizes] if len(spelled) else sizes
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(pieces), [None, pa.py_buffer(at), spelled.buffers()[2] or pa.py_buffer(b"")]
        )
        texts = pc.utf8_slice_codeunits(texts.cast(pa.large_string()), 1).cast(pa.string())
        return pc.if_else(pieces.is_valid(), texts, pa.scalar(None, pa.string()))


class Lattice:
    """Lattices of many chunks of text at once.

    A state is a place in a chunk; state 0 is the end of every chunk.  States
    are numbered by their distance from the end, and the edges of a state lie
    side by side.  Probabilities are whole numbers, so that sums are exact and
    samples do not depend on the texts that share a batch.
    """

    def __init__(self, points: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary):
        """``points`` holds the characters of all chunks, one chunk after the other."""
        n = len(points)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(n)
        begin, length, piece = self._matches(points, left, vocabulary)

        narrow = left.astype(np.uint16) if n and left.max() < 1 << 16 else left
        state = np.zeros(n + 1, dtype=np.int64)
        state[np.argsort(narrow, kind="stable")] = np.arange(1, n + 1)
        self.start = state[np.cumsum(lengths) - lengths]
        # Matches come by length, so each is the next edge of its state; long pieces, mostly the likely ones, go first.
        degree = np.bincount(np.concatenate([state[b] for b in begin]), minlength=n + 1)
        self.first = np.concatenate(([0], np.cumsum(degree)))
        free = self.first[:-1].copy()
        self.piece, self.to = np.empty(self.first[-1], dtype=np.int32), np.empty(self.first[-1], dtype=np.int64)
        for b, size, ids in zip(begin[::-1], length[::-1], piece[::-1]):
            edge = free[state[b]]
            free[state[b]] += 1
            self.piece[edge] = ids
            self.to[edge] = np.where(left[b] > size, state[b + size], 0)
        self.origin = np.repeat(np.arange(n + 1), degree)

        score = vocabulary.scores[np.maximum(self.piece, 0)]
        lost = np.flatnonzero(self.piece < 0)
        score[lost] = vocabulary.byte_score * _n_bytes(self.piece[lost])
        total = np.zeros(n + 1)  # log of the summed probability of all ways from a state to the end
        log_p = np.empty(len(score))
        step = np.concatenate(([1], 1 + np.cumsum(np.bincount(left)[1:]))) if n else [1]
        for low, high in zip(step[:-1], step[1:]):
            if low < high:
                a, b = self.first[low], self.first[high]
                ways, firsts = score[a:b] + total[self.to[a:b]], self.first[low:high] - a
                own = self.origin[a:b] - low
                most = np.maximum.reduceat(ways, firsts)
                total[low:high] = most + np.log(np.add.reduceat(np.exp(ways - most[own]), firsts))
                log_p[a:b] = ways - total[low:high][own]
        self.log_p = np.rint(log_p * _LOG_UNIT).astype(np.int64)
        self.p = (np.exp(log_p) * _UNIT).astype(np.int64) + 2  # no edge is impossible, and a state's sum exceeds any draw
        upto = np.concatenate(([0], np.cumsum(self.p)))
        before, after = upto[self.first[:-1]], upto[self.first[1:]]
        self.upto = upto[1:] - before[self.origin]
        self.rest = (after - before)[self.origin] - self.p

    @staticmethod
    def _matches(points: np.ndarray, left: np.ndarray, vocabulary: Vocabulary) -> tuple[list, list, list]:
        """Where pieces of each length begin, the lengths, and the pieces; a character without a piece is ``-1 - point``."""
        seen = np.where(points == 0x20, _SPACE_MARK, np.where(points == _SPACE_MARK, 0x110000, points)).astype(np.uint64)
        seen += np.uint64(1)
        at, key = np.arange(len(points)), np.zeros(len(points), dtype=np.uint64)
        begin, length, piece = [], [], []
        for size in range(1, vocabulary.longest + 1):
            inside = np.flatnonzero(left[at] >= size)
            at = at[inside]
            key = (key[inside] + seen[at + (size - 1)]) * _STEP
            found = vocabulary.find(key)
            known = np.flatnonzero(found > -2)
            at, key, found = at[known], key[known], found[known]
            whole = np.flatnonzero(found >= 0)
            starts, ids = at[whole], found[whole]
            if size == 1:
                lacking = np.ones(len(points), dtype=bool)
                lacking[starts] = False
                lost = np.flatnonzero(lacking)
                starts, ids = np.concatenate((starts, lost)), np.concatenate((ids, -1 - points[lost]))
            begin.append(starts)
            length.append(size)
            piece.append(ids)
        return begin, length, piece

    def walk(self, states: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way to the end from each state: the edges in order, state by state, and their number for each."""
        owner = np.flatnonzero(states)
        n_edges, taken = np.zeros(len(states), dtype=np.int64), []
        states, seeds = states[owner], seeds[owner]
        while len(states):
            draw = _draw(seeds)
            edge = self.first[states]
            further = np.flatnonzero(self.upto[edge] <= draw)
            while len(further):  # the likely ways come first, so few states look past the first edge
                edge[further] += 1
                further = further[self.upto[edge[further]] <= draw[further]]
            n_edges[owner] += 1
            taken.append((owner, edge))
            states = self.to[edge]
            active = np.flatnonzero(states)
            states, owner, seeds = states[active], owner[active], seeds[active] + _STEP
        edges, first = np.empty(n_edges.sum(), dtype=np.int64), np.cumsum(n_edges) - n_edges
        for step, (owner, edge) in enumerate(taken):
            edges[first[owner] + step] = edge
        return edges, n_edges

    def other_edge(self, barred: np.ndarray, edge: np.ndarray, mass: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """A random edge from the state of each ``edge`` that is not in its row of ``barred``; ``mass`` is what these weigh."""
        mark = (_draw(seeds) / _UNIT * mass).astype(np.int64)
        edge = self.first[self.origin[edge]]
        further = np.arange(len(edge))
        while len(further):
            e = edge[further]
            weight = np.where((barred[further] == e[:, None]).any(axis=1), 0, self.p[e])
            passed = mark[further] >= weight
            mark[further] -= np.where(passed, weight, 0)
            further = further[passed]
            edge[further] += 1
        return edge


def _n_bytes(piece: np.ndarray) -> np.ndarray:
    """Length in UTF-8 of characters without a piece."""
    return 1 + (-1 - piece > 0x7F) + (-1 - piece > 0x7FF) + (-1 - piece > 0xFFFF)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers (the output function of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _draw(seeds: np.ndarray) -> np.ndarray:
    """Uniform whole numbers from 0 up to ``_UNIT``."""
    return (_mixed(seeds) >> np.uint64(24)).astype(np.int64)


def _spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]``, ``first[i] + 1``, ... of each span, one span after the other."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _peaks(bound: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest bound of each span and its place."""
    at, row = _spans(first, size), np.repeat(np.arange(len(size)), size)
    values = bound[at]
    most = np.maximum.reduceat(values, np.cumsum(size) - size)
    hits = np.flatnonzero(values == most[row])[::-1]
    place = np.empty(len(size), dtype=np.int64)
    place[row[hits]] = at[hits]  # the last write, which is the first place, stays
    return most, place


class Search:
    """The k best perturbed paths of many texts, found side by side: one path of every text a round.

    ``path`` holds the paths of all rounds, and ``low`` and ``size`` say where
    that of a round and text lies.  ``bound`` has for each place of a path the
    best perturbed score among the paths that turn off there.
    """

    def __init__(self, lattice: Lattice, chunks: np.ndarray, n_chunks: np.ndarray, seeds: np.ndarray, k: int):
        self.lattice, self.seeds, n = lattice, seeds, len(n_chunks)
        self.path, self.chunk, self.bound = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        self.low, self.size, self.turn = np.zeros((3, k, n), dtype=np.int64)
        self.log_p, self.score, self.best = np.full((3, k, n), -np.inf)
        self.place = np.zeros((k, n), dtype=np.int64)
        self.barred = np.full((k, n, k), -1, dtype=np.int64)
        ends, starts = np.cumsum(n_chunks), lattice.start[chunks]
        self.begin = ends - n_chunks
        if not n:
            return
        texts, chunk = np.arange(n), np.arange(len(chunks))
        path, n_edges = lattice.walk(starts, self._noise(0, np.repeat(texts, n_chunks), chunk - np.repeat(self.begin, n_chunks)))
        score = -np.log(-np.log((_draw(self._noise(1, texts, 0)) + 0.5) / _UNIT))
        self._add(0, texts, path, np.repeat(chunk, n_edges), np.add.reduceat(n_edges, self.begin), 0, score)
        for k_th in range(1, k):
            texts = np.flatnonzero(self.best.max(axis=0) > -np.inf)
            if not len(texts):
                return
            self._turn_off(k_th, texts, starts, ends[texts])

    def _noise(self, stream: int, texts: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """A seed for each place of a text, different for each stream."""
        own = _mixed(self.seeds + np.array([stream], dtype=np.uint64) * _STEP)[texts]
        return _mixed(own + np.asarray(place).astype(np.uint64) * _STEP)

    def _turn_off(self, k_th: int, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Draw the next path of each text from the set with the best bound."""
        source = self.best[:, texts].argmax(axis=0)
        at, score = self.place[source, texts], self.best[source, texts]
        barred = np.where((at == self.turn[source, texts])[:, None], self.barred[source, texts], -1)
        left = self.lattice.rest[self.path[at]] - np.where(barred >= 0, self.lattice.p[barred], 0).sum(axis=1)
        barred[:, k_th - 1] = self.path[at]
        self.barred[k_th, texts] = barred
        self.bound[at] = -np.inf
        low = self.low[source, texts]
        self.best[source, texts], self.place[source, texts] = _peaks(self.bound, low, self.size[source, texts])

        edge = self.lattice.other_edge(barred, self.path[at], left, self._noise(4 * k_th + 1, texts, 0))
        here = self.chunk[at]
        chunk, first = _spans(here, ends - here), np.cumsum(ends - here) - (ends - here)
        states = starts[chunk]
        states[first] = self.lattice.to[edge]
        place = chunk - np.repeat(self.begin[texts], ends - here)
        tail, n_edges = self.lattice.walk(states, self._noise(4 * k_th, np.repeat(texts, ends - here), place))
        n_tail, n_kept = np.add.reduceat(n_edges, first), at - low
        size = n_kept + 1 + n_tail
        start = np.cumsum(size) - size
        both = np.empty((2, size.sum()), dtype=np.int64)
        kept, old, new = _spans(start, n_kept), _spans(low, n_kept), _spans(start + n_kept + 1, n_tail)
        both[0, kept], both[1, kept] = self.path[old], self.chunk[old]
        both[0, start + n_kept], both[1, start + n_kept] = edge, here
        both[0, new], both[1, new] = tail, np.repeat(chunk, n_edges)
        self._add(k_th, texts, both[0], both[1], size, n_kept, score)

    def _add(
        self, k_th: int, texts: np.ndarray, path: np.ndarray, chunk: np.ndarray, size: np.ndarray, turn: np.ndarray | int, score: np.ndarray
    ) -> None:
        """Store new paths and bound the sets of paths that turn off from their last turn on."""
        start = np.cumsum(size) - size
        log_p = self.lattice.log_p[path]
        upto = np.cumsum(log_p)
        before = upto - log_p
        self.log_p[k_th, texts] = (upto[start + size - 1] - before[start]) / _LOG_UNIT
        places = _spans(start + turn, size - turn)
        row = np.repeat(np.arange(len(texts)), size - turn)
        rest = self.lattice.rest[path[places]]
        barred = self.barred[k_th, texts]
        rest[np.cumsum(size - turn) - (size - turn)] -= np.where(barred >= 0, self.lattice.p[barred], 0).sum(axis=1)
        open_ = np.flatnonzero(rest > 0)
        places, row, rest = places[open_], row[open_], rest[open_]
        mass = (before[places] - before[start][row]) / _LOG_UNIT + np.log(rest / _UNIT)
        noise = (_draw(self._noise(4 * k_th + 2, texts[row], places - start[row])) + 0.5) / _UNIT
        bound = np.full(len(path), -np.inf)
        bound[places] = mass - np.log(np.exp(mass - score[row]) - np.log(noise))

        low = len(self.path) + start
        self.path, self.chunk = np.concatenate((self.path, path)), np.concatenate((self.chunk, chunk))
        self.bound = np.concatenate((self.bound, bound))
        self.low[k_th, texts], self.size[k_th, texts], self.turn[k_th, texts] = low, size, low + turn
        self.score[k_th, texts] = score
        self.best[k_th, texts], self.place[k_th, texts] = _peaks(self.bound, low, size)


def _spelled(piece: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids, with characters that have none spelled out in bytes, and how many ids stand for each."""
    width = np.ones(len(piece), dtype=np.int64)
    lost = np.flatnonzero(piece < 0)
    if not len(lost):
        return piece, width
    width[lost] = _n_bytes(piece[lost])
    out = np.repeat(piece, width)
    spelled = "".join(map(chr, (-1 - piece[lost]).tolist())).encode()
    out[out < 0] = vocabulary.of_byte[np.frombuffer(spelled, dtype=np.uint8)]
    return out, width


def _chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The characters of all texts, where their chunks begin, the chunks' lengths and their number in each text.

    A chunk is a word with the spaces before it, spaces alone or a line feed.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    ends = np.cumsum([0, *map(len, texts)])
    gap, line = points == 0x20, points == 0x0A
    begins = line.copy()
    begins[1:] |= line[:-1] | (gap[1:] & ~gap[:-1])
    begins[ends[:-1]] = True
    first = np.flatnonzero(begins)
    return points, first, np.diff(first, append=len(points)), np.diff(np.searchsorted(first, ends))


def _kinds(points: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One chunk of each kind of equal chunks, and the kind of every chunk."""
    if not len(first):
        return first, first
    inside = np.arange(len(points)) - np.repeat(first, length)
    mark = np.add.reduceat(_mixed(((inside << 21) + points).astype(np.uint64) * _STEP), first)
    _, kinds, kind = np.unique(mark, return_index=True, return_inverse=True)
    like = kinds[kind]
    if (length[like] == length).all() and (points[np.repeat(first[like], length) + inside] == points).all():
        return kinds, kind
    return np.arange(len(first)), np.arange(len(first))  # different chunks with equal marks: each is its own kind


def segment_texts(texts: list[str | None], seeds: np.ndarray, k: int, vocabulary: Vocabulary) -> pa.Array:
    """For each text its samples: pieces, log-probability, score and log of the inclusion probability."""
    given = np.array([text is not None for text in texts], dtype=bool)
    points, first, length, n_chunks = _chunks([" " + text for text in texts if text is not None])
    kinds, kind = _kinds(points, first, length)
    lattice = Lattice(points[_spans(first[kinds], length[kinds])], length[kinds], vocabulary)
    found = Search(lattice, kind, n_chunks, seeds[given].astype(np.uint64), k)

    text, k_th = np.nonzero(found.size.T)
    size = found.size[k_th, text]
    pieces, width = _spelled(lattice.piece[found.path[_spans(found.low[k_th, text], size)]], vocabulary)
    ends = np.concatenate(([0], np.cumsum(width)))[np.concatenate(([0], np.cumsum(size)))]
    log_p = found.log_p[k_th, text]
    above = log_p - found.best.max(axis=0, initial=-np.inf)[text]
    log_inclusion = np.where(above < -30, above, np.log(-np.expm1(-np.exp(np.clip(above, -30, 50)))))
    columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pieces, pa.int32()))]
    columns += [pa.array(x, pa.float64()) for x in (log_p, found.score[k_th, text], np.minimum(log_inclusion, 0.0))]
    structs = pa.StructArray.from_arrays(columns, ["pieces", "log_prob", "score", "log_inclusion"])
    n_samples = np.zeros(len(texts), dtype=np.int64)
    n_samples[given] = (found.size > 0).sum(axis=0)
    ends = np.concatenate(([0], np.cumsum(n_samples)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs, mask=pa.array(~given))


def _shared_vocabulary(spark: SparkSession, model_file: str, sharpness: float):
    """A function that gives each worker its vocabulary, built once from the broadcast model file."""
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())
    built: list[Vocabulary] = []

    def vocabulary() -> Vocabulary:
        if not built:
            built.append(Vocabulary(model.value, sharpness))
        return built[0]

    return vocabulary


def sample_segmentations(
    docs: DataFrame, text: str, key: str, model_file: str, k: int = 2, sharpness: float = 1.0, seed: int = 1, into: str = "samples"
) -> DataFrame:
    """``docs`` with an array column ``into`` of up to ``k`` distinct segmentations, best perturbed score first.

    ``sharpness`` above 1 favours likely pieces, below 1 it evens them out.
    """
    vocabulary = _shared_vocabulary(docs.sparkSession, model_file, sharpness)
    kept = docs.drop(into)
    # Whole texts are large, so one that is kept anyway isn't passed on twice.
    place = kept.columns.index(text) if text in kept.columns else len(kept.columns)
    own = [] if text in kept.columns else [docs[text].alias("_text")]
    work = kept.select(*kept.columns, *own, F.xxhash64(F.lit(seed), docs[key]).alias("_seed"))
    n_kept = len(kept.columns)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n in _portions(pc.fill_null(pc.utf8_length(batch.column(place)), 0).to_numpy()):
                columns = batch.slice(at, n).columns
                column = segment_texts(columns[place].to_pylist(), columns[-1].to_numpy(), k, vocabulary())
                yield pa.RecordBatch.from_arrays([*columns[:n_kept], column], [*batch.schema.names[:n_kept], into])

    return work.mapInArrow(sample, StructType([*kept.schema.fields, StructField(into, _SAMPLES)]))


def decode_pieces(spark: SparkSession, pieces: Column, model_file: str) -> Column:
    """The text of an array of piece ids."""
    vocabulary = _shared_vocabulary(spark, model_file, 1.0)

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return vocabulary().decode(rows)

    return decode(pieces)
