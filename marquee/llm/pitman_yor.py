"""Language-model scores from a hierarchical Pitman-Yor process.

Every previous word is a context with a restaurant of its own, whose customers
are the words that follow it.  A new table there sends a customer to the parent
that all contexts share, the word restaurant.  A new table of that one draws its
word from a spelling model: restaurants for the contexts of the next byte, where
a context of three bytes shares its parent (the last two) with all contexts that
end alike, and so on up to a uniform choice.  So a word never seen gets the
probability of its spelling.

Tables are sampled by Gibbs steps from the contexts upwards.  Word pairs are
seated several times given the weight of a new table, and their mean tables are
the customers of the word restaurant.  Its sweeps seat all customers of every
word anew given the other tables, send one customer per table to the spelling
restaurants, and seat those.  Scores average the predictive probabilities over
the sweeps after the first ones.

Texts are handled in blocks.  A block keeps its word numbers in a file; what it
knows about its words and word pairs travels in packets, one for each range of
hashes, and the answers come back in the same order.  So words and pairs that
occur everywhere are one entry a block, and no task holds more than one range or
one block.  Packets grow with the square of the blocks, some 3,000 for 30 GB of
compressed texts.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import text as tx
from marquee.llm.files import as_uri, new_file, open_file
from marquee.llm.scratch import Stored, new_folder

BURN_IN, SAMPLES = 2, 2
# Bytes 0-255, and 256 for the edge of a word; the end of a text is a word without bytes.
EDGE, SYMBOLS = 256, 257
# Bytes that a spelling context reaches back, and the values it keeps of each: five bits tell a-z apart.
REACH, CLASSES = 3, 32
STRENGTH, DISCOUNT = 1.0, 0.5
# Most words follow a context once, so contexts leave more to their parent.
PAIR_DISCOUNT = 0.8
BLOCK_BYTES = 20 << 20
# Bits of a hash that a packet holds; its range adds those above.
KEY_BITS = 40


class Spelling(NamedTuple):
    """Seatings by context length, longest last: codes (context and next symbol)
    with their own share, and contexts with the share left to the parent."""

    codes: list[np.ndarray]
    own: list[np.ndarray]
    contexts: list[np.ndarray]
    rest: list[np.ndarray]

    def chances(self, length: int) -> np.ndarray:
        """Chance of every symbol (columns) after every context of ``length`` bytes (rows)."""
        if length < 0:
            return np.full((1, SYMBOLS), 1 / SYMBOLS, np.float32)
        own, rest = np.zeros(CLASSES ** length * SYMBOLS, np.float32), np.ones(CLASSES ** length, np.float32)
        if self.codes:
            own[self.codes[length]], rest[self.contexts[length]] = self.own[length], self.rest[length]
        parent = self.chances(length - 1)
        table = np.tile(parent, (CLASSES ** length // len(parent), 1))
        table *= rest[:, None]
        table += own.reshape(-1, SYMBOLS)
        return table


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers sat down one after the other.

    ``opening`` is the weight of a new table that serves the dish.  After the
    first customers, they come in parties of about 3% of those seated, for
    which the chance of a new table stays the same.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight = customers[order], opening[order]
    tables, seated = (left > 0).astype(np.int64), 1
    while (active := int(np.searchsorted(-left, -seated))):
        party = np.minimum(1 + seated // 32, left[:active] - seated)
        old = np.maximum(seated - discount * tables[:active], 0)
        tables[:active] += rng.binomial(party, weight[:active] / (old + weight[:active]))
        seated += 1 + seated // 32
    out = np.empty_like(tables)
    out[order] = tables
    return out


def fit_spelling(codes: np.ndarray, customers: np.ndarray, before: Spelling, seed: int) -> Spelling:
    """Seat the customers of every context anew, each level sending one customer per table to its parent."""
    rng, levels = np.random.default_rng(seed), []
    for length in reversed(range(REACH + 1)):
        contexts, place = np.unique(codes // SYMBOLS, return_inverse=True)
        strength = STRENGTH + DISCOUNT * np.bincount(place)
        parent = before.chances(length - 1).ravel()
        tables = seat(customers, strength[place] * parent[codes % len(parent)], DISCOUNT, rng)
        total = np.bincount(place, weights=customers) + STRENGTH
        levels.append((codes, ((customers - DISCOUNT * tables) / total[place]).astype(np.float32),
                       contexts, ((STRENGTH + DISCOUNT * np.bincount(place, weights=tables)) / total).astype(np.float32)))
        codes, place = np.unique(codes % (CLASSES ** max(length - 1, 0) * SYMBOLS), return_inverse=True)
        customers = np.bincount(place, weights=tables, minlength=len(codes)).astype(np.int64)
    return Spelling(*map(list, zip(*reversed(levels))))


def spell_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each word's bytes and closing edge with the context before them, and where each word begins."""
    gap = b"\n" * REACH
    flat = np.frombuffer(gap + gap.join(words) + gap, np.uint8).astype(np.int64)
    edge = flat == 10
    flat[edge] = EDGE
    classes = np.where(edge, 0, flat % CLASSES)
    sizes = np.array([len(word) for word in words]) + 1
    starts = np.cumsum(sizes + REACH - 1) - sizes + 1
    at, context = tx.gather(starts, sizes), 0
    for back in reversed(range(1, REACH + 1)):
        context = context * CLASSES + classes[at - back]
    return context * SYMBOLS + flat[at], np.cumsum(sizes) - sizes


class Franchise(NamedTuple):
    """One state of the sampler: customers and tables of the word restaurant, its discount, and the spelling model."""

    customers: int
    tables: int
    discount: float
    spelling: Spelling

    def log_chance(self, customers: np.ndarray, tables: np.ndarray, log_spelling: np.ndarray) -> np.ndarray:
        """Natural log of the predictive probability of each word."""
        with np.errstate(divide="ignore"):
            own = np.log(np.maximum(customers - self.discount * tables, 0))
        return np.logaddexp(own, np.log(STRENGTH + self.discount * self.tables) + log_spelling) - np.log(self.customers + STRENGTH)


def pack(values: np.ndarray, kind: str) -> bytes:
    return zlib.compress(values.astype(kind).tobytes(), 1)


def unpack(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), kind)


class Block(NamedTuple):
    """Texts of one task: word numbers, 0 for the end of a text, and the distinct words from number 1 on."""

    doc_ids: np.ndarray
    held_out: np.ndarray
    sizes: np.ndarray
    tokens: bytes
    words: bytes

    def numbers(self) -> np.ndarray:
        return unpack(self.tokens, "<i4")

    def trained(self) -> np.ndarray:
        """Whether each token belongs to a training text."""
        return ~np.repeat(self.held_out, self.sizes)

    def spelled(self) -> list[bytes]:
        return zlib.decompress(self.words).split(b"\n")

    def codes(self) -> np.ndarray:
        """Hash of each word."""
        flat = np.frombuffer(zlib.decompress(self.words) + b"\n", np.uint8)
        starts, ends, _ = tx.word_bounds(flat)
        return np.append(np.uint64(0), tx.mix(tx.hash_words(flat, starts, ends)))


def keys(codes: np.ndarray, ranges: int) -> np.ndarray:
    """Hashes as the number of their range, then their last bits."""
    part = ((codes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    return part << np.uint64(KEY_BITS) | codes & np.uint64(2 ** KEY_BITS - 1)


class Pairs(NamedTuple):
    """Distinct word pairs of a block in the order of their keys, and the pair of every token."""

    keys: np.ndarray
    before: np.ndarray
    word: np.ndarray
    which: np.ndarray


def word_pairs(block: Block, tokens: np.ndarray, ranges: int) -> Pairs:
    """Each token with the one before it; a text begins after an end."""
    codes, before = block.codes(), np.append(np.int32(0), tokens[:-1])
    found, first, which = np.unique(keys(tx.mix(codes[before] * tx.ROLL + codes[tokens]), ranges), return_index=True, return_inverse=True)
    return Pairs(found, before[first], tokens[first], which)


def packets(found: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Number and extent of each range in sorted keys."""
    parts = (found >> np.uint64(KEY_BITS)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(parts)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(parts)] if len(parts) else []):
        yield int(parts[start]), slice(start, stop)


def store_blocks(docs: DataFrame, modulus: int, folder: str) -> DataFrame:
    """Write the texts as blocks of word numbers to ``folder`` and return the numbers of the blocks."""
    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held = TaskContext.get().partitionId() << 32, []
        known: dict[int, int] = {}
        words, size = [], 0

        def close() -> pd.DataFrame:
            ids, outside, sizes, tokens = (np.concatenate(part) for part in zip(*held))
            with new_file(f"{folder}/{block}") as out:
                pickle.dump(Block(ids, outside, sizes, pack(tokens, "<i4"), zlib.compress(b"\n".join(words), 1)), out)
            return pd.DataFrame({"block": [block]})

        for frame in tx.blocks(frames):
            cut = tx.cut_words(frame["raw"].tolist(), tx.LOWER)
            codes = cut.hashes.tolist()
            place = np.array([known.get(code, -1) for code in codes], np.int64)
            new = np.flatnonzero(place < 0)
            place[new] = 1 + len(words) + np.arange(len(new))
            words += cut.spell(new)
            known.update((codes[i], n) for i, n in zip(new.tolist(), place[new].tolist()))
            held.append((frame["doc_id"].to_numpy(), frame["held_out"].to_numpy(bool), np.diff(cut.bounds) + 1,
                         np.insert(place[cut.which], cut.bounds[1:], 0)))
            size += int(frame["raw"].str.len().sum())
            if size >= BLOCK_BYTES:
                yield close()
                block, held, known, words, size = block + 1, [], {}, [], 0
        if held:
            yield close()

    split = (tx.remainder(modulus) == 0).alias("held_out")
    return tx.with_bytes(docs, split).mapInPandas(index, "block long")


def read_block(folder: str, block: int) -> Block:
    with open_file(f"{folder}/{block}") as file:
        return pickle.loads(file.read())


def seat_pairs(blocks: DataFrame, folder: str, ranges: int, draws: int) -> DataFrame:
    """Packets of each block's word pairs with ``own`` (customers less the discount of
    their mean tables) and ``tables`` (those of the pairs that no earlier block has)."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number in frame["block"]:
                block = read_block(folder, number)
                tokens = block.numbers()
                pairs, size = word_pairs(block, tokens, ranges), int(tokens.max()) + 1
                customers = np.bincount(pairs.which[block.trained()], minlength=len(pairs.keys))
                # With one table for each pair, as the block sees its contexts and words.
                seen = customers > 0
                after, contexts = np.bincount(pairs.before[seen], minlength=size), np.bincount(pairs.word[seen], minlength=size)
                opening = (STRENGTH + PAIR_DISCOUNT * after[pairs.before]) * contexts[pairs.word] / max(contexts.sum(), 1)
                low = pairs.keys & np.uint64(2 ** KEY_BITS - 1)
                rows = [(number, part, (low[at] >> np.uint64(32)).astype("u1").tobytes(), low[at].astype("<u4").tobytes(),
                         pack(customers[at], "<u4"), opening[at].astype("<f2").tobytes()) for part, at in packets(pairs.keys)]
                yield pd.DataFrame(rows, columns=["block", "range", "high", "low", "customers", "opening"])

    def seat_range(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        low = np.concatenate([np.frombuffer(x, "<u4") for x in rows["low"]]).astype(np.uint64)
        high = np.concatenate([np.frombuffer(x, "u1") for x in rows["high"]]).astype(np.uint64)
        found, first, which = np.unique(high << np.uint64(32) | low, return_index=True, return_inverse=True)
        add = lambda name, read: np.bincount(which, np.concatenate([read(x) for x in rows[name]]), len(found))
        customers = add("customers", lambda x: unpack(x, "<u4")).astype(np.int64)
        opening = add("opening", lambda x: np.frombuffer(x, "<f2").astype(float)) + 1e-9
        rng = np.random.default_rng([1, int(rows["range"].iloc[0])])
        tables = sum(seat(customers, opening, PAIR_DISCOUNT, rng) for _ in range(draws)) / draws
        own, new = (customers - PAIR_DISCOUNT * tables)[which], np.zeros(len(which))
        new[first] = tables
        ends = np.cumsum([len(x) for x in rows["high"]])
        cut = lambda values: [pack(part, "<f4") for part in np.split(values, ends[:-1])]
        return pd.DataFrame({"block": rows["block"], "range": rows["range"], "own": cut(own), "tables": cut(new)})

    return (blocks.mapInPandas(count, "block long, range int, high binary, low binary, customers binary, opening binary")
            .groupBy("range").applyInPandas(seat_range, "block long, range int, own binary, tables binary"))


WORD_COUNTS = ("n", "after", "customers")


def count_words(seated: DataFrame, folder: str, ranges: int) -> DataFrame:
    """Packets of each block's words: training tokens ``n``, tables ``after`` them as a
    context, and their ``customers`` in the word restaurant.  Keeps the pairs' own shares in a file."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("range")
        number = int(rows["block"].iloc[0])
        block = read_block(folder, number)
        tokens, codes = block.numbers(), block.codes()
        pairs = word_pairs(block, tokens, ranges)
        tables = np.concatenate([unpack(x, "<f4") for x in rows["tables"]])
        with new_file(f"{folder}/{number}-own") as out:
            out.write(pack(np.concatenate([unpack(x, "<f4") for x in rows["own"]]), "<f4"))
        counts = (np.bincount(tokens[block.trained()], minlength=len(codes)), np.bincount(pairs.before, tables, len(codes)),
                  np.bincount(pairs.word, tables, len(codes)))
        found, spelled = keys(codes, ranges), [b"", *block.spelled()]
        order = np.argsort(found, kind="stable")
        out = [(number, part, zlib.compress(b"\n".join([spelled[i] for i in order[at]]), 1), *[pack(c[order[at]], "<f4") for c in counts])
               for part, at in packets(found[order])]
        return pd.DataFrame(out, columns=["block", "range", "words", *WORD_COUNTS])

    return seated.groupBy("block").applyInPandas(count, "block long, range int, words binary, n binary, after binary, customers binary")


def merge_words(packed: DataFrame) -> DataFrame:
    """One row per word with its counts over all blocks; at first each has one table."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        words = pd.Series([w for x in rows["words"] for w in zlib.decompress(x).split(b"\n")])
        counts = {name: np.concatenate([unpack(x, "<f4") for x in rows[name]]).astype(float) for name in WORD_COUNTS}
        total = pd.DataFrame(counts).groupby(words).sum()
        n, customers = np.rint(total["n"]).astype("int64"), np.rint(total["customers"]).astype("int64")
        return pd.DataFrame({"range": rows["range"].iloc[0], "word": total.index, "tokens": n, "after": total["after"], "n": customers,
                             "tables": np.minimum(customers, 1), "log_total": -np.inf})

    return packed.groupBy("range").applyInPandas(
        merge, "range int, word binary, tokens long, after double, n long, tables long, log_total double")


def sweep(lexicon: DataFrame, state: Franchise, seed: int, sample: bool) -> DataFrame:
    """Add the words' predictive probabilities under ``state`` if it counts as a sample, then seat their customers anew."""
    def step(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chances = np.log(state.spelling.chances(REACH)).ravel()
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for frame in frames:
            if len(frame):
                codes, starts = spell_codes(frame["word"].tolist())
                spelled = np.add.reduceat(chances[codes].astype(np.float64), starts)
                customers, total = frame["n"].to_numpy(), frame["log_total"].to_numpy()
                if sample:
                    total = np.logaddexp(total, state.log_chance(customers, frame["tables"].to_numpy(), spelled))
                opening = (STRENGTH + state.discount * state.tables) * np.exp(spelled)
                yield frame.assign(tables=seat(customers, opening, state.discount, rng), log_total=total)

    return lexicon.mapInPandas(step, lexicon.schema)


def spelling_customers(lexicon: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """One customer per table of each word, for every byte of its spelling.  There
    are at most 32 ** 3 * 257 codes, whatever the size of the corpus."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, counts = np.zeros(0, np.int64), np.zeros(0)
        for frame in frames:
            if len(frame):
                codes, starts = spell_codes(frame["word"].tolist())
                weights = np.repeat(frame["tables"].to_numpy(), np.diff(np.append(starts, len(codes))))
                seen, place = np.unique(np.append(seen, codes), return_inverse=True)
                counts = np.bincount(place, weights=np.append(counts, weights), minlength=len(seen))
        yield pd.DataFrame({"code": seen, "n": counts.astype(np.int64)})

    rows = (lexicon.where("tables > 0").select("word", "tables").mapInPandas(count, "code int, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toPandas())
    return rows["code"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def score_texts(docs: DataFrame, modulus: int = 10, burn_in: int = BURN_IN, samples: int = SAMPLES,
                each_token: bool = False) -> DataFrame:
    """Score every row of ``docs`` with a model of those whose id's checksum modulo ``modulus`` is not 0.

    Tokens are the words between white space, A-Z lower-cased, and one end per
    text.  Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` (log10
    probability under unigram counts with 0.1 added) and ``score`` (log10
    probability under the model); perplexity is ``10 ** (-score / n_tokens)``.
    With ``each_token``, ``token_scores`` holds the log10 probability of every
    token.  Null and empty texts have the end only.  Repeated rows count and are
    scored one by one.  Without training texts every word gets the uniform
    chance of its spelling.
    """
    folder = as_uri(new_folder(docs.sparkSession, "blocks"))
    blocks = Stored(store_blocks(docs, modulus, folder), "block-numbers").df
    ranges = max(blocks.count(), 1)
    packed = Stored(count_words(seat_pairs(blocks.repartition(ranges), folder, ranges, samples), folder, ranges), "words").df
    lexicon = Stored(merge_words(packed), "lexicon")
    known, total, customers, tables, once, twice = (int(x or 0) for x in lexicon.df.agg(
        F.count_if(F.col("tokens") > 0), F.sum("tokens"), F.sum("n"), F.sum("tables"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    spelling = Spelling([], [], [], [])
    for turn in range(burn_in + samples):
        spelling = fit_spelling(*spelling_customers(lexicon.df), spelling, turn)
        state, before = Franchise(customers, tables, discount, spelling), lexicon
        lexicon = Stored(sweep(before.df, state, turn, turn >= burn_in), "lexicon")
        before.remove()
        tables = lexicon.df.agg(F.sum("tables")).first()[0] or 0

    def look_up(rows: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        place = pd.Index(words["word"])
        out = []
        for row in rows.itertuples(index=False):
            at = place.get_indexer(zlib.decompress(row.words).split(b"\n"))
            out.append((row.block, row.range, *[pack(words[name].to_numpy()[at], "<f8") for name in ("tokens", "after", "log_total")]))
        return pd.DataFrame(out, columns=["block", "range", "tokens", "after", "log_total"])

    answers = packed.select("block", "range", "words").groupBy("range").cogroup(
        lexicon.df.select("range", "word", "tokens", "after", "log_total").groupBy("range")).applyInPandas(
        look_up, "block long, range int, tokens binary, after binary, log_total binary")
    base = np.log10(total + 0.1 * (known + 1))

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("range")
        number = int(rows["block"].iloc[0])
        block = read_block(folder, number)
        tokens, codes = block.numbers(), block.codes()
        order = np.argsort(keys(codes, ranges), kind="stable")
        counts, after, chance = np.zeros((3, len(codes)))
        for values, name in ((counts, "tokens"), (after, "after"), (chance, "log_total")):
            values[order] = np.concatenate([unpack(x, "<f8") for x in rows[name]])
        chance = np.exp(chance) / samples
        pairs = word_pairs(block, tokens, ranges)
        with open_file(f"{folder}/{number}-own") as file:
            own = unpack(file.read(), "<f4")
        rest = STRENGTH + PAIR_DISCOUNT * after[pairs.before]
        logs = np.log10((own + rest * chance[pairs.word]) / (counts[pairs.before] + STRENGTH))[pairs.which]
        starts = np.cumsum(block.sizes) - block.sizes
        add = lambda values: np.add.reduceat(values, starts)
        found = pd.DataFrame({"doc_id": block.doc_ids, "held_out": block.held_out, "n_tokens": block.sizes,
                              "n_known": add((counts > 0).astype(np.int64)[tokens]), "train_tokens": total,
                              "base_score": add((np.log10(counts + 0.1) - base)[tokens]), "score": add(logs)})
        return found.assign(token_scores=np.split(logs, starts[1:])) if each_token else found

    kind = docs.schema["doc_id"].dataType.simpleString()
    return answers.groupBy("block").applyInPandas(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
               + ", token_scores array<double>" * each_token)
