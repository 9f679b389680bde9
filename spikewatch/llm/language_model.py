"""Language-model scores: a small causal self-attention model, and word frequencies of the whole corpus.

The attention model learns from the subword ids of all training documents.  It starts from the
ids' frequencies in all of them and a first fit to a small sample; then each partition goes on
training with its own texts, and the partitions' parameters are averaged, each row by how
often it was used.  It predicts the next id in two steps, both from the ids before it.  Ids are the leaves of Huffman's
tree.  Its top is one softmax over ``CLASSES`` branches, the commonest of which are single ids; below them every
fork on the way to an id is a yes-or-no decision.  Long texts are
read in overlapping windows of ``WINDOW`` ids; each id is scored once, in the window that
shows it at least ``CONTEXT`` ids before it.

The base score comes from the counts of all words of all training documents.  Only words
that make up at least one in ``HEAD`` of all tokens are sent to every task, at most
``HEAD`` of them by arithmetic; counts of all other words are joined.
"""

from __future__ import annotations

import base64
import heapq
import os
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.language import fold
from spikewatch.llm.tables import id_and_text, saved, smallest, table
from spikewatch.llm.words import SPACED, Words, chunks, split_words

WINDOW, CONTEXT = 32, 8
INPUTS, WIDTH = 512, 16
#: Branches of the tree of ids that are told apart at once.
CLASSES = 64
HEAD = 500_000
#: Training documents, chosen by hash, and characters of each, that the attention model's first fit learns from.
SAMPLE, PIECE = 2_000, 2_000
STEPS = 600
#: Windows in a step of the training on all documents, and its rate.
BATCH, RATE = 128, 0.004
#: Parameters that are averaged together.
BLOCK = 1 << 12
#: Words whose ids a worker remembers.
MEMORY = 300_000
#: Bytes of text scored at once; the more, the fewer times a word's ids are looked up.
CHUNK_BYTES = 2 << 20
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Subwords:
    """Subword ids of whole words, each with a blank before it, from a file of byte-pair ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.size = max(ranks.values()) + 2
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[int, list[int]] = {}

    @property
    def end(self) -> int:
        """Id of the end of a text, which also stands before its first id."""
        return self.size - 1

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and the first id of each word with the number of ids at the end."""
        code, first, number = distinct_codes(words)
        flat, sizes = self.distinct(words, code, first)
        each = sizes[number]
        bounds = np.concatenate([[0], np.cumsum(each)])
        shift = (np.cumsum(sizes) - sizes)[number] - bounds[:-1]
        return flat[np.repeat(shift, each) + np.arange(bounds[-1])], bounds

    def distinct(self, words: Words, code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, given each one's code and a place where it stands, and the number of ids of each."""
        if len(self.known) > MEMORY:
            self.known.clear()
        known, data = self.known, words.data.tobytes()
        for c, a, b in zip(code.tolist(), words.start[first].tolist(), words.end[first].tolist()):
            if c not in known:
                known[c] = self.encoding.encode_ordinary(" " + data[a:b].decode("utf-8", "replace"))
        lists = [known[c] for c in code.tolist()]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


def distinct_codes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words' codes in order of appearance, the first place of each, and the number in this order of every word."""
    found = pa.array(words.code).dictionary_encode()
    number = found.indices.to_numpy()
    first = np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))
    return found.dictionary.to_numpy(), first, number


_LOADED: dict[str, Subwords] = {}


def subwords(path: str) -> Subwords:
    if path not in _LOADED:
        _LOADED[path] = Subwords(path)
    return _LOADED[path]


@dataclass
class Attention:
    """One causal attention head that leads to an id by a choice of branch and yes-or-no decisions, each taken from the context."""

    inputs: np.ndarray  #: input class of each id
    branch: np.ndarray  #: branch of the tree that each id is on
    nodes: np.ndarray  #: decisions on the way from there to each id, one id after the other
    sides: np.ndarray  #: 1 or -1, the answer to each of them that leads to the id
    ends: np.ndarray  #: end of each id's decisions
    params: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, skip: int = 0) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """What the model holds after each place from ``skip`` on, for windows of input classes; also what training needs.

        An input's query, key and value are sums of one part for its class and one for its place, so they are looked up.
        The last column of the values is 1, so that it adds up the scores.
        """
        p = self.params
        table, place = (np.hstack([m, m @ p["mix"], np.full((len(m), 1), one, np.float32)]) for m, one in ((p["embed"], 1), (p["place"], 0)))
        parts = table.take(x, axis=0)
        parts += place
        e, q, k, v = _split(parts)
        scores = q[:, skip:] @ k.transpose(0, 2, 1)
        np.minimum(scores, 80, out=scores)
        np.exp(scores, out=scores)
        scores *= _SEEN[skip:]
        held = scores @ v
        total = held[..., WIDTH:] + np.float32(1e-30)
        return e[:, skip:] + held[..., :WIDTH] / total, (parts, scores, total)

    def branches(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the context adds to each branch's chance, for each row of ``h``; the branches' own shares; the sum of the products."""
        branch, share = self.params["branch"], np.exp(self.params["share"])
        weight = h @ branch.T
        if len(h) and np.abs(h).max() * np.abs(branch).sum(axis=1).max() > 60:
            np.clip(weight, -60, 60, out=weight)
        np.exp(weight, out=weight)
        return weight, share, weight @ share

    def decisions(self, h: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The decisions that lead to the target ids: node, row of ``h``, right answer and its odds (logarithm).

        The last array has the first decision of each row that needs any.
        """
        end = self.ends[target]
        size = end - np.where(target > 0, self.ends[target - 1], 0)
        row = np.repeat(np.arange(len(target)), size)
        after = np.cumsum(size)
        at = np.arange(len(row)) + (end - after)[row]
        node, right = self.nodes[at], self.sides[at]
        odds = np.einsum("ij,ij->i", h.take(row, axis=0), self.params["node"].take(node, axis=0)) + self.params["lean"][node]
        return node, row, right, odds * right, (after - size)[size > 0]

    def log_chance(self, h: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural logarithm of each target id's probability, for one row of ``h`` each."""
        weight, share, total = self.branches(h)
        branch = self.branch[target]
        chance = np.log(weight[np.arange(len(h)), branch] * share[branch] / total)
        _, row, _, odds, first = self.decisions(h, target)
        if len(row):
            chance[row[first]] -= np.add.reduceat(np.log(1 + np.exp(np.minimum(-odds, 80))), first)
        return chance


def decision_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Huffman's tree over ids, cut into at most ``CLASSES`` branches at its top.

    Returns ``branch``, ``nodes``, ``sides`` and ``ends`` as in ``Attention``, and by frequency alone the logarithms of
    each branch's chance and of each decision's odds.
    """
    size = len(counts)
    heap = [(n, i) for i, n in enumerate(counts.tolist())]
    heapq.heapify(heap)
    parent, side, lean = np.zeros(2 * size - 1, np.int64), np.full(2 * size - 1, -1, np.int8), np.zeros(size - 1, np.float32)
    weight = np.append(counts, np.zeros(size - 1))
    for new in range(size, 2 * size - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left] = parent[right] = new
        side[right], lean[new - size], weight[new] = 1, np.log(b / a), a + b
        heapq.heappush(heap, (a + b, new))
    # Forks are made from the rarest to the commonest, so the last ones are the top of the tree.
    top = 2 * size - 1 - min(CLASSES - 1, size - 1)
    found, row, at, branch = [], np.arange(size), np.arange(size), np.zeros(size, np.int64)
    while len(row):
        up = parent[at]
        there = up >= top
        branch[row[there]] = at[there]
        row, at, up = row[~there], at[~there], up[~there]
        found.append((row, up - size, side[at]))
        at = up
    row, nodes, sides = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(row, kind="stable")
    heads, branch = np.unique(branch, return_inverse=True)
    share = np.log(weight[heads] / weight[heads].sum()).astype(np.float32)
    return branch, nodes[order].astype(np.int32), sides[order], np.cumsum(np.bincount(row, minlength=size)), share, lean[: top - size]


#: 1 where a place (first) sees another (second), itself included.
_SEEN = np.tri(WINDOW, dtype=np.float32)


def _split(parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Embedding, query, key and value, which stand side by side; the value has one more column."""
    return parts[..., :WIDTH], parts[..., WIDTH : 2 * WIDTH], parts[..., 2 * WIDTH : 3 * WIDTH], parts[..., 3 * WIDTH :]


def windows(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the ids before each id, the ids to predict at their last places (-1: none), and the text of each window.

    ``bounds`` has the first id of each text and the number of ids at the end.  Each text is followed by ``end``.
    """
    sizes, step = np.diff(bounds) + 1, WINDOW - CONTEXT
    sequence = np.insert(ids, bounds[1:], end)
    first = np.concatenate([[0], np.cumsum(sizes)])
    each = -(-sizes // step)
    row = np.repeat(np.arange(len(sizes)), each)
    at = (np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)) * step
    place = at[:, None] + np.arange(-CONTEXT, step)
    before = np.clip(first[row][:, None] + place - 1, 0, max(len(sequence) - 1, 0))
    x = np.where((place >= 1) & (place <= sizes[row][:, None]), sequence[before], end)
    target = place[:, CONTEXT:]
    there = target < sizes[row][:, None]
    return x, np.where(there, sequence[np.where(there, first[row][:, None] + target, 0)], -1), row


def untrained(counts: np.ndarray, seed: int = 1) -> Attention:
    """A model that gives each id its chance by ``counts``, whatever the context."""
    random, size = np.random.default_rng(seed), len(counts)
    order = np.argsort(-counts, kind="stable")
    inputs, own = np.zeros(size, np.int64), min(INPUTS * 3 // 4, size)
    inputs[order[:own]] = np.arange(own)
    inputs[order[own:]] = own + np.arange(size - own) % (INPUTS - own)
    branch, nodes, sides, ends, share, lean = decision_tree(counts + 0.1)
    shape = lambda *s: random.normal(0, 0.2, s).astype(np.float32)
    return Attention(inputs, branch, nodes, sides, ends, {
        "embed": shape(INPUTS, WIDTH), "place": shape(WINDOW, WIDTH), "mix": shape(WIDTH, 3 * WIDTH),
        "branch": np.zeros((len(share), WIDTH), np.float32), "share": share, "node": np.zeros((len(lean), WIDTH), np.float32), "lean": lean,
    })


def _sums(rows: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """Sum of the ``rows`` that share an ``index`` below ``size``; by columns, which NumPy adds up much faster than rows."""
    return np.stack([np.bincount(index, column, size) for column in rows.T], axis=1).astype(np.float32)


class Learner:
    """Improves a model's parameters in place: decisions by Adagrad, as most are rare, and all else by Adam."""

    def __init__(self, model: Attention):
        self.model, self.step = model, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in model.params.items()} for _ in range(2))
        #: How often each row of each parameter was used.
        self.used = {k: np.zeros(len(v)) for k, v in model.params.items()}

    def learn(self, x: np.ndarray, y: np.ndarray, rate: float) -> None:
        """One step on windows of ids ``x`` and the ids to predict ``y``."""
        model, params = self.model, self.model.params
        seen, real = model.inputs[x], y >= 0
        h, (parts, a, sums) = model.forward(seen, CONTEXT)
        e, q, k, v = _split(parts)
        known, target = h[real], y[real]
        miss, share, total = model.branches(known)
        # miss * share / total is each branch's chance, less 1 for the right one.
        branch = model.branch[target]
        miss[np.arange(len(known)), branch] -= total / share[branch]
        pull = miss @ (share[:, None] * params["branch"]) / total[:, None]
        both = share[:, None] * (miss.T @ (np.column_stack([known, np.ones(len(known), np.float32)]) / total[:, None])) / len(known)
        g = {"branch": both[:, :-1], "share": both[:, -1]}
        node, row, right, odds, _ = model.decisions(known, target)
        if len(row):
            error = (-right / (1 + np.exp(np.minimum(odds, 80)))).astype(np.float32)
            pull += _sums(params["node"].take(node, axis=0) * error[:, None], row, len(known))
            visits = np.bincount(node, minlength=len(params["node"]))
            nodes = np.flatnonzero(visits)
            number = np.zeros(len(visits), np.int64)
            number[nodes] = np.arange(len(nodes))
            number, visits = number[node], visits[nodes]
            slopes = {"node": _sums(known.take(row, axis=0) * error[:, None], number, len(nodes)), "lean": np.bincount(number, error)}
            for name, slope in slopes.items():
                self.square[name][nodes] += slope**2
                params[name][nodes] -= 5 * rate * slope / np.sqrt(1 + self.square[name][nodes])
                self.used[name][nodes] += visits
        dh = np.zeros_like(h)
        dh[real] = pull / len(known)
        slope = np.zeros((*seen.shape, 4 * WIDTH), np.float32)
        de, dq, dk, dv = _split(slope)
        # The scores aren't divided by their sums yet; the slope at h is, instead.
        part = dh / sums
        ds = part @ v[..., :WIDTH].transpose(0, 2, 1)
        ds -= np.einsum("ijk,ijk->ij", part, h - e[:, CONTEXT:])[..., None]
        ds *= a
        back = lambda m: m.transpose(0, 2, 1)
        de[:, CONTEXT:], dq[:, CONTEXT:], dk[:], dv[:] = dh, ds @ k, back(ds) @ q[:, CONTEXT:], back(a) @ part
        slope, e = slope.reshape(-1, 4 * WIDTH), e.reshape(-1, WIDTH)
        g["mix"] = e.T @ slope[:, WIDTH:]
        de = slope[:, :WIDTH] + slope[:, WIDTH:] @ params["mix"].T
        g["embed"], g["place"] = _sums(de, seen.ravel(), INPUTS), de.reshape(-1, WINDOW, WIDTH).sum(axis=0)
        self.step += 1
        for name in g:
            p, mean, square = params[name], self.mean[name], self.square[name]
            mean += 0.1 * (g[name] - mean)
            square += 0.01 * (g[name] ** 2 - square)
            p -= rate * (mean / (1 - 0.9**self.step)) / (np.sqrt(square / (1 - 0.99**self.step)) + 1e-6)
            self.used[name] += np.bincount(seen.ravel(), minlength=INPUTS) if name == "embed" else len(x)


def train(ids: np.ndarray, bounds: np.ndarray, size: int, steps: int = STEPS, seed: int = 1, counts: np.ndarray | None = None) -> Attention:
    """Fit the model to texts of ids below ``size``, the last of which ends every text; ``counts`` has each id's frequency if not theirs."""
    if counts is None:
        counts = np.bincount(ids, minlength=size) + 0.0
        counts[size - 1] = len(bounds) - 1
    random, model = np.random.default_rng(seed), untrained(counts, seed)
    learner = Learner(model)
    x, y, _ = windows(ids, bounds, size - 1)
    for step in range(steps if len(x) else 0):
        rows = random.integers(0, len(x), 128)
        learner.learn(x[rows], y[rows], 0.02 * (1 - step / (steps + 1)))
    return model


def log10_chances(model: Attention, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Base-10 logarithm of each text's probability under the model, its end included."""
    x, y, row = windows(ids, bounds, len(model.inputs) - 1)
    out = np.zeros(len(bounds) - 1)
    for at in range(0, len(x), BATCH):
        wanted = y[at : at + BATCH]
        real = wanted >= 0
        h, _ = model.forward(model.inputs[x[at : at + BATCH]], CONTEXT)
        found = np.zeros(wanted.shape)
        found[real] = model.log_chance(h[real], wanted[real])
        np.add.at(out, row[at : at + BATCH], found.sum(axis=1))
    return out / np.log(10)


def first_fit(docs: DataFrame, path: str, counts: np.ndarray, sample: int) -> Attention:
    """Train on a piece of each of at most ``sample`` documents, those with the smallest hashes; ``counts`` has the ids' frequencies."""
    by = F.xxhash64("doc_id", F.lit("sample"))
    start = F.pmod(by, F.greatest(F.char_length("text") - PIECE, F.lit(1))) + 1
    rows = docs.where("text is not null").select(by.alias("by"), F.substring("text", start.cast("int"), F.lit(PIECE)).alias("text"))
    texts = [r["text"] for r in smallest(rows, F.col("by"), sample, docs.count()).collect()]
    tokens, words = subwords(path), split_words(pa.array(texts, pa.string()), SPACED, lower=True)
    ids, bounds = tokens.ids(words)
    return train(ids, bounds[words.first], tokens.size, counts=counts)


def fit(docs: DataFrame, path: str, counts: np.ndarray) -> Attention:
    """Train on all of ``docs``: each partition on its own from the first fit on, then averaged."""
    model = first_fit(docs, path, counts, SAMPLE)
    start = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = replace(start.value, params={k: v.copy() for k, v in start.value.params.items()})
        learner, random = Learner(own), np.random.default_rng(1)
        for part in chunks(batches, "text", CHUNK_BYTES):
            words = split_words(part.column("text"), SPACED, lower=True)
            ids, bounds = subwords(path).ids(words)
            x, y, _ = windows(ids, bounds[words.first], len(own.inputs) - 1)
            order = random.permutation(len(x))
            for at in range(0, len(order), BATCH):
                learner.learn(x[order[at : at + BATCH]], y[order[at : at + BATCH]], RATE)
        if not learner.step:
            return
        used = np.concatenate([np.repeat(learner.used[k], v[0].size) for k, v in own.params.items()]).astype(np.float32)
        change = np.concatenate([(v - start.value.params[k]).ravel() for k, v in own.params.items()]) * used
        task = TaskContext.get().partitionId()
        for at in range(0, len(used), BLOCK):
            if used[at : at + BLOCK].any():
                lists = [pa.array([v[at : at + BLOCK]], pa.list_(pa.float32())) for v in (used, change)]
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([task]), *lists], ["at", "task", "used", "change"])

    def average(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("task")
        used, change = (sum(v.values.to_numpy().astype(float) for v in rows.column(k)) for k in ("used", "change"))
        return pa.table({"at": rows.column("at").slice(0, 1), "change": pa.array([change / np.maximum(used, 1)], pa.list_(pa.float32()))})

    blocks = docs.select("text").mapInArrow(run, "at long, task long, used array<float>, change array<float>")
    found = saved(blocks.groupBy("at").applyInArrow(average, "at long, change array<float>"), "attention").toArrow()
    total = np.zeros(sum(v.size for v in model.params.values()), np.float32)
    for at, change in zip(found.column("at").to_pylist(), found.column("change")):
        total[at : at + len(change)] = change.values.to_numpy()
    parts = np.split(total, np.cumsum([v.size for v in model.params.values()])[:-1])
    return replace(model, params={k: v + part.reshape(v.shape) for (k, v), part in zip(model.params.items(), parts)})


def word_counts(docs: DataFrame, path: str) -> DataFrame:
    """``n`` for every distinct word of ``docs`` (``word`` is its code), A-Z lowered, and for every subword id (``is_id``)."""

    def run(batches):
        tokens = subwords(path)
        ids = np.zeros(tokens.size)
        rows = lambda is_id, word, n: pa.RecordBatch.from_arrays([pa.array(np.full(len(word), is_id)), pa.array(word), pa.array(n)], ["is_id", "word", "n"])
        for part in chunks(batches, "text", 4 << 20):
            words = split_words(part.column("text"), SPACED, lower=True)
            code, first, number = distinct_codes(words)
            n = np.bincount(number, minlength=len(code))
            flat, sizes = tokens.distinct(words, code, first)
            ids += np.bincount(flat, weights=np.repeat(n, sizes), minlength=tokens.size)
            yield rows(False, code.view(np.int64), n)
        yield rows(True, np.flatnonzero(ids), ids[ids > 0].astype(np.int64))

    return docs.select("text").mapInArrow(run, "is_id boolean, word long, n long").groupBy("is_id", "word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, held_out: Column, path: str | None = None) -> DataFrame:
    """One row per document with its base score and the attention model's score, both base-10 logarithms.

    Rows for which ``held_out`` (over ``doc_id``) is true teach nothing.  Tokens are the words, A-Z lowered,
    and one end per text, so null and empty texts have one token.  ``base_score`` adds up the logarithms of the
    tokens' smoothed frequencies; ``n_known`` tokens occur in training.  ``score`` is the probability of
    the text's words with one blank before each.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = id_and_text(docs).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    learned = docs.where("not held_out")
    counted = saved(word_counts(learned, path), "word-counts")
    counts = counted.where("not is_id").select("word", "n")
    ends = learned.count()
    often = counted.where("is_id").toArrow()
    id_counts = np.zeros(subwords(path).size)
    id_counts[often.column("word").to_numpy()] = often.column("n").to_numpy()
    id_counts[subwords(path).end] = ends
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = total + ends, distinct + (ends > 0)
    under = tokens + 0.5 * (distinct + 1)
    frequent = counts.where(F.col("n") * HEAD >= tokens).orderBy("word").toArrow() if tokens else counts.limit(0).toArrow()
    head, held = (frequent.column(c).to_numpy() for c in ("word", "n"))
    model = docs.sparkSession.sparkContext.broadcast((head, np.log10((held + 0.5) / under), fit(learned, path, id_counts)))
    end_score = float(np.log10((ends + 0.5) / under))

    def run(batches):
        head, chance, attention = model.value
        for part in chunks(batches, "text", CHUNK_BYTES):
            words = split_words(part.column("text"), SPACED, lower=True)
            ids, bounds = subwords(path).ids(words)
            code = words.code.view(np.int64)
            at = np.minimum(np.searchsorted(head, code), max(len(head) - 1, 0))
            there = head[at] == code if len(head) else np.zeros(len(code), bool)
            add = lambda v: np.bincount(words.row, weights=v, minlength=part.num_rows)
            rest = np.concatenate([[0], np.cumsum(~there)])[words.first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), part.column("held_out"), pa.array(words.counts + 1),
                    pa.array(add(there).astype(np.int64) + (ends > 0)),
                    pa.array(add(np.where(there, chance[at], 0) if len(head) else np.zeros(len(code))) + end_score),
                    pa.array(log10_chances(attention, ids, bounds[words.first])),
                    pa.ListArray.from_arrays(pa.array(rest), pa.array(code[~there])),
                ],
                ["doc_id", "held_out", "n_tokens", "n_frequent", "frequent_score", "score", "rest"],
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent_score double, score double, rest array<long>"
    scored = saved(docs.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    n = F.coalesce("n", F.lit(0))
    rest = (
        scored.select("row", F.explode("rest").alias("word")).join(counts, "word", "left").groupBy("row")
        .agg(F.sum(F.log10((n + 0.5) / F.lit(under))).alias("rest_score"), F.sum((n > 0).cast("long")).alias("n_rest"))
    )
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("frequent_score") + F.coalesce("rest_score", F.lit(0.0))).alias("base_score"), "score",
    )


def document_scores(spark, data_dir: str) -> DataFrame:
    """Score of every document, by models that never saw fold 1 of 5."""
    return score_documents(table(spark, data_dir, "documents"), fold(5) == 1)
