"""Tell a text's language by how few phrases of a known text it can be built from.

For each language a suffix automaton holds every substring of some labelled text. A text is read
once per language: each phrase is the longest match from where the last one ended. The language whose
phrases cost least wins. Labels, sources and ids play no part in it.

A phrase costs the logarithm of the known text's length, as it names a place there. A longer known text
gives longer phrases, and each costs more, so languages with little and with much known text compare fairly.

Only the labelled sample is bounded: the first `SAMPLE_TEXT_CHARS` characters, from the first letter on, of
`SAMPLE_ROWS` texts per language, cut to `SAMPLE_CHARS` characters together.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegraph.llm.held import held

SAMPLE_ROWS = 64
SAMPLE_TEXT_CHARS = 6000
SAMPLE_CHARS = 20_000
PIECE = 256
UNKNOWN = "und"
_NOTHING: dict = {}  # before the first phrase, and after a character that the known text lacks
_LETTER_RUNS = re.compile(r"[^\W\d_]+").findall


def _plain(text: str) -> str:
    """Lower-case words with a blank around each."""
    return f" {' '.join(_LETTER_RUNS(text.lower()))} "


def suffix_automaton(text: str) -> dict:
    """The start state; each state maps a character to the next state. All substrings of the text can be read."""
    states, links, lengths, last = [{}], [-1], [0], 0
    for char in text:
        new = len(states)
        states.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and char not in states[at]:
            states[at][char] = new
            at = links[at]
        if at >= 0:
            known = states[at][char]
            if lengths[known] == lengths[at] + 1:
                links[new] = known
            else:
                copy = len(states)
                states.append(states[known].copy())
                lengths.append(lengths[at] + 1)
                links.append(links[known])
                while at >= 0 and states[at].get(char) == known:
                    states[at][char] = copy
                    at = links[at]
                links[known] = links[new] = copy
        last = new
    for state in states:
        for char, target in state.items():
            state[char] = states[target]
    return states[0]


def phrases(text: str, start: dict, most: float = float("inf")) -> float:
    """Number of longest matches, one after the other, that the text falls into.

    Once there are more than `most`, the rest is taken to need as many for its length.
    """
    count, state = 0, _NOTHING
    for begin in range(0, len(text), PIECE):
        for char in text[begin:begin + PIECE]:
            state = state.get(char)
            if state is None:
                count += 1
                state = start.get(char, _NOTHING)
        if count > most:
            return count * len(text) / min(begin + PIECE, len(text))
    return count


def phrase_cost(known: str) -> float:
    """A very short known text has few phrases to offer, so that it counts as a tenth of a full sample."""
    return math.log(max(len(known), SAMPLE_CHARS // 10))


def closest_languages(text: str, automata: list[tuple[str, dict, float]]) -> list[tuple[float, str]]:
    """(cost of all phrases, language), least first. The likeliest languages by the text's first piece are read
    first, so that those which can no longer be among the best two stop early. The best two always read the whole text."""
    order = sorted((phrases(text[:PIECE], start) * cost, lang, i) for i, (lang, start, cost) in enumerate(automata))
    second, found = float("inf"), []
    for _, lang, i in order:
        _, start, cost = automata[i]
        found.append((phrases(text, start, second / cost) * cost, lang))
        if len(found) > 1:
            second = sorted(found)[1][0]
    return sorted(found)


def _automata(samples: tuple[tuple[str, str], ...]) -> list[tuple[str, dict, float]]:
    """Built once in each Python process."""
    return held(("languages", samples), lambda: [(lang, suffix_automaton(text), phrase_cost(text)) for lang, text in samples])


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     id_col: str = "doc_id") -> tuple[tuple[str, str], ...]:
    """(language, sample text) from labelled rows, chosen by a hash of the id.

    Rows without a label, a text or any letter teach nothing. No usable row gives no languages.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "text")
    piece = F.regexp_extract(text_col, rf"(?s)\p{{L}}.{{0,{SAMPLE_TEXT_CHARS - 1}}}", 0)
    rows = (labelled.select(F.col(lang_col).alias("lang"), piece.alias("text"), F.col(id_col).alias("id"))
            .where(F.col("lang").isNotNull() & (F.col("text") != ""))
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_ROWS)
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("n", "text"))).alias("texts")).orderBy("lang").collect())
    return tuple((r.lang, "".join(_plain(t.text) for t in r.texts)[:SAMPLE_CHARS]) for r in rows)


def identify(text: Column | str, samples: tuple[tuple[str, str], ...]) -> Column:
    """struct(lang, score) for each whole text.

    score is 1 - cost of the best language / cost of the next best: near 0 if they are hard to
    tell apart; ties go to the first language by name. With one language it is 1. A null text or one
    without a letter is `und` with score 0; so is every text if no language is known.
    """

    @F.arrow_udf("lang string, score double")
    def language(texts: pa.Array) -> pa.Array:
        automata, langs, scores = _automata(samples), [], []
        for text in texts.to_pylist():
            plain = _plain(text or "")
            if not automata or not any(map(str.isalpha, plain)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            needed = closest_languages(plain, automata)
            langs.append(needed[0][1])
            scores.append(1 - needed[0][0] / needed[1][0] if len(needed) > 1 else 1.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Otherwise a filter on the result would have every text read twice.
    return language.asNondeterministic()(text)
