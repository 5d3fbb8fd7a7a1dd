"""Language of every word in code-switched text, with a linear-chain conditional random field.

A word is scored by its affixes, its n-grams and the lexicons that hold it;
learned transitions tie it to its neighbours.  The forward-backward algorithm
gives each word's probability of belonging to each language, and their mean
over a text tells its main language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import column, limit_batches, stored
from rillet.llm.words import LOWER, Texts, Words, hash_spans, mix, split_words, text_chunks

UNKNOWN = "und"
BUCKETS = 1 << 18
AFFIX = 4
BLOCK = 64
PASSAGE_WORDS = 24

#: Word bytes: ASCII letters and everything outside ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[97:123] = LETTERS[128:] = True


@dataclass
class Model:
    """Languages, lexicon, and the learned weights of features and transitions."""

    languages: list[str]
    lexicon: np.ndarray
    members: np.ndarray
    weights: np.ndarray
    moves: np.ndarray


def features(texts: Texts, words: Words, lexicon: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in a row, and where those of each word begin.

    Every word has its first and last 1 to 4 bytes and all runs of three bytes,
    in hashed buckets, and one feature for each language whose lexicon holds it.
    """
    data, starts, ends = LOWER[texts.data], words.starts, words.ends
    n = np.arange(len(starts))
    owner, found = [], []
    for size in range(1, AFFIX + 1):
        for side, spans in ((1, (starts, np.minimum(starts + size, ends))), (2, (np.maximum(ends - size, starts), ends))):
            owner.append(n)
            found.append(mix(hash_spans(data, *spans) + np.uint64(8 * size + side)) % np.uint64(BUCKETS))
    grams = np.maximum(ends - starts - 2, 0)
    at = np.repeat(starts - np.cumsum(grams) + grams, grams) + np.arange(grams.sum())
    wide = data.astype(np.uint64)
    owner.append(np.repeat(n, grams))
    found.append(mix(wide[at] | wide[at + 1] << np.uint64(8) | wide[at + 2] << np.uint64(16)) % np.uint64(BUCKETS))
    if len(lexicon):
        place = np.minimum(np.searchsorted(lexicon, words.hashes), len(lexicon) - 1)
        word, language = np.nonzero(members[place] & (lexicon[place] == words.hashes)[:, None])
        owner.append(word)
        found.append((BUCKETS + language).astype(np.uint64))
    whose = np.concatenate(owner)
    order = np.argsort(whose, kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.searchsorted(whose[order], n)


def distinct(words: Words) -> tuple[Words, np.ndarray]:
    """Each different word once, and which of them every word is."""
    hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    return Words(words.starts[first], words.ends[first], hashes, np.array([0, len(first)])), which


def unit(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def emissions(weights: np.ndarray, found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each word's factor per language; the largest is 1."""
    score = np.add.reduceat(weights[found], first, axis=0)
    return np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -50))


def probabilities(factors: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Every word's probability per language, by the forward-backward algorithm over whole texts.

    Texts are cut into blocks that are worked on side by side: first how each
    block carries the state through it, then the state at every block's edges,
    then the words inside.  The result is that of one pass over each text.
    """
    n_labels = len(moves)
    length = np.diff(bounds)
    blocks = -(-length // BLOCK)
    text = np.repeat(np.arange(len(length)), blocks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = bounds[:-1][text] + number * BLOCK
    size = np.minimum(length[text] - number * BLOCK, BLOCK)
    order = np.argsort(-size, kind="stable")
    live = np.searchsorted(-size[order], -np.arange(BLOCK), "left")  # blocks longer than t, longest first
    at, opening = first[order], number[order] == 0

    carry = np.tile(np.eye(n_labels), (len(at), 1, 1))
    for t in range(BLOCK):
        m = live[t]
        step = (carry[:m].reshape(-1, n_labels) @ moves).reshape(m, n_labels, n_labels)
        if t == 0:
            step[opening] = 1  # no transition leads to a text's first word
        step *= factors[at[:m] + t][:, None]
        carry[:m] = step / step.max(axis=(1, 2), keepdims=True)
    carried = np.empty_like(carry)
    carried[order] = carry

    # States before the first and after the last word of every block.
    before, after = np.ones((len(text), n_labels)), np.ones((len(text), n_labels))
    block_of = np.cumsum(blocks) - blocks
    for k in range(1, int(blocks.max(initial=0))):
        now = block_of[blocks > k] + k
        before[now] = unit(np.einsum("bi,bij->bj", before[now - 1], carried[now - 1]))
        back = block_of[blocks > k] + blocks[blocks > k] - k
        after[back - 1] = unit(np.einsum("bij,bj->bi", carried[back], after[back]))

    out = np.empty_like(factors)
    state = before[order]
    for t in range(BLOCK):
        m = live[t]
        moved = state[:m] @ moves
        if t == 0:
            moved[opening] = 1
        state[:m] = out[at[:m] + t] = unit(moved * factors[at[:m] + t])
    state = after[order]
    for t in range(BLOCK - 1, -1, -1):
        m = live[t]
        here = at[:m] + t
        out[here] = unit(out[here] * state[:m])
        state[:m] = unit((factors[here] * state[:m]) @ moves.T)
    return out


def passages(batches):
    """Runs of 24 words of each text, with its language."""
    for batch in batches:
        texts, language = column(batch, "text"), column(batch, "lang")
        rows, found = [], []
        for part in text_chunks(texts):
            words, body = split_words(part, LETTERS), part.data.tobytes()
            for k, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                for at in range(low, high, PASSAGE_WORDS):
                    found.append(body[words.starts[at]:words.ends[min(at + PASSAGE_WORDS, high) - 1]].decode())
                    rows.append(part.rows.start + k)
        yield pa.RecordBatch.from_arrays([language.take(pa.array(rows, pa.int64())), pa.array(found, pa.string())],
                                         ["lang", "text"])


def examples(docs: DataFrame, max_texts: int, max_passages: int) -> pa.Table:
    """Passages (lang, text) to learn from: different ones, and at most so many of each language."""
    place = lambda by: F.row_number().over(Window.partitionBy("lang").orderBy(by))
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string"), "text")
    chosen = known.groupBy("lang", F.xxhash64("text").alias("digest")).agg(F.count("*").alias("n"))
    chosen = stored(chosen.withColumn("place", place("digest")).where(F.col("place") <= max_texts)
                    .select("lang", "digest"), "language-texts")
    cut = (known.withColumn("digest", F.xxhash64("text")).join(chosen, ["lang", "digest"]).dropDuplicates(["lang", "digest"])
           .select("lang", "text").mapInArrow(passages, "lang string, text string").distinct())
    return (cut.withColumn("digest", F.xxhash64("text")).withColumn("place", place("digest"))
            .where(F.col("place") <= max_passages).orderBy("digest", "lang").select("lang", "text").toArrow())


def fit(docs: DataFrame, max_texts: int = 400, max_passages: int = 2500, rounds: int = 30, hold: float = 1e-5) -> Model:
    """Learn from texts with a known language (columns ``text``, ``lang``).

    At most ``max_texts`` different texts of each language are read, and
    ``max_passages`` of their passages used, chosen by a hash of their content.
    The passages are lined up in that order, so the model sees languages
    change and learns how often they do.  ``hold`` keeps weights small.
    """
    limit_batches(docs.sparkSession)
    table = examples(docs, max_texts, max_passages)
    label = table["lang"].to_pandas().to_numpy()
    languages = sorted(set(label))
    n = len(languages)
    whole = pa.array([" ".join(table["text"].to_pylist())], pa.large_string())
    model = Model(languages, np.zeros(0, np.uint64), np.zeros((0, n), bool), np.zeros((BUCKETS + n, n)), np.ones((n, n)))
    if n < 2:
        return model
    texts = next(text_chunks(whole))
    words = split_words(texts, LETTERS)
    sizes = [np.diff(split_words(part, LETTERS).bounds) for part in text_chunks(table["text"].combine_chunks())]
    truth = np.repeat(np.searchsorted(languages, label), np.concatenate(sizes))
    each, which = distinct(words)
    held = np.zeros((len(each.hashes), n))
    np.add.at(held, (which, truth), 1)
    # A lexicon holds the words that a language uses again and again.
    model.lexicon, model.members = each.hashes, held >= 3
    found, first = features(texts, each, model.lexicon, model.members)
    per_word = np.diff(np.append(first, len(found)))

    length = len(which) // BLOCK * BLOCK or len(which)
    line, truth = which[:length].reshape(-1, min(BLOCK, length)), truth[:length].reshape(-1, min(BLOCK, length))
    held = np.zeros((len(each.hashes), n))
    np.add.at(held, (line.ravel(), truth.ravel()), 1)
    moved = np.zeros((n, n))
    np.add.at(moved, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    moves, seen, seen_moves = np.zeros((n, n)), np.full_like(model.weights, 1e-8), np.full((n, n), 1e-8)
    for _ in range(rounds):
        factor, change = emissions(model.weights, found, first)[line], np.exp(moves)
        ahead, back = np.empty_like(factor), np.ones_like(factor)
        ahead[:, 0] = unit(factor[:, 0])
        for t in range(1, line.shape[1]):
            ahead[:, t] = unit((ahead[:, t - 1] @ change) * factor[:, t])
        expected = np.zeros((n, n))
        for t in range(line.shape[1] - 1, 0, -1):
            after = factor[:, t] * back[:, t]
            both = ahead[:, t - 1, :, None] * change * after[:, None]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back[:, t - 1] = unit(after @ change.T)
        share = unit(ahead * back).reshape(-1, n)
        missing = held - np.column_stack([np.bincount(line.ravel(), share[:, k], len(held)) for k in range(n)])
        slope = np.column_stack([np.bincount(found, np.repeat(missing[:, k], per_word), len(seen)) for k in range(n)])
        slope = slope / length - hold * model.weights
        seen += slope ** 2
        model.weights += 0.3 * slope / np.sqrt(seen)
        slope = (moved - expected) / length - hold * moves
        seen_moves += slope ** 2
        moves += 0.3 * slope / np.sqrt(seen_moves)
    model.moves = np.exp(moves)
    model.weights = model.weights.astype(np.float32)
    return model


def label_words(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` and ``runs``: the spans of words in one language.

    ``score`` is the expected share of words in that language, 0 to 1.  A run is
    (start, end, lang) in bytes of the UTF-8 text.  Texts that are NULL or hold no
    letter are ``und`` with score 0 and no runs, as is every text if the model
    knows no language.  Columns of ``docs`` with these three names are replaced.
    """
    limit_batches(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "runs")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    run_type = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def run(batches):
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            best, score, runs = [], [], []
            for part in text_chunks(column(batch, "text")):
                words = split_words(part, LETTERS)
                size = np.diff(words.bounds)
                share = np.zeros((len(size), max(len(model.languages), 1)))
                label = np.zeros(len(words.hashes), np.int64)
                if len(label) and model.languages:
                    each, which = distinct(words)
                    factor = emissions(model.weights, *features(part, each, model.lexicon, model.members))[which]
                    chance = probabilities(factor, words.bounds, model.moves)
                    label = chance.argmax(axis=1)
                    filled = size > 0
                    share[filled] = np.add.reduceat(chance, words.bounds[:-1][filled]) / size[filled][:, None]
                known = (size > 0) & bool(model.languages)
                best.append(np.where(known, share.argmax(axis=1), len(model.languages)))
                score.append(np.clip(share.max(axis=1), 0, 1))
                text = np.repeat(np.arange(len(size)), size)
                new = np.flatnonzero(np.diff(label, prepend=-1) | np.diff(text, prepend=-1)) if model.languages else text[:0]
                last = np.append(new[1:], len(label))[:len(new)] - 1
                offset = part.offsets[text[new]]
                runs.append(pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text[new], np.arange(len(size) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(words.starts[new] - offset), pa.array(words.ends[last] - offset),
                                                names.take(pa.array(label[new]))], fields=list(run_type))))
            none = np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names.take(pa.array(np.concatenate([none, *best]).astype(np.int64))),
                 pa.array(np.concatenate([none, *score])), pa.concat_arrays([pa.array([], pa.list_(run_type)), *runs])],
                [*batch.schema.names, "lang_pred", "score", "runs"])

    added = docs.limit(0).selectExpr("*", "'' AS lang_pred", "0D AS score",
                                     "CAST(NULL AS array<struct<start:long,end:long,lang:string>>) AS runs")
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(run, added.schema).withColumns({
        "lang_pred": F.when(letter, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(letter, F.col("score")).otherwise(0.0),
        "runs": F.when(letter, F.col("runs")).otherwise(F.array().cast(added.schema["runs"].dataType))})
