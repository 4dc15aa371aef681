"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in each language's sample. The phrase count times
the bits needed to encode one phrase estimates the text's cross entropy, and the language with the lowest is chosen.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.llm.batches import to_byte_buffer, iter_text_slices
from geodispatch.llm.documents import (
    VALID_TEXT,
    assign_fold,
    read_corpus,
    sample_training_documents,
)
from geodispatch.llm.suffix_automaton import Passages, build_automaton, count_phrases

Automata = Mapping[str, np.ndarray]

UNDETERMINED = "und"
SAMPLE_CHARS = 100_000
# Short texts that match several known languages still score above this. Unknown languages score near zero.
MIN_SCORE = 0.1

_PARSE_BATCH_BYTES = 6 << 20
_SPACE = ord(" ")
_BYTE_TO_SYMBOL = np.array(
    [byte if byte > 127 or chr(byte).islower() else _SPACE for byte in range(256)],
    np.uint8,
)
_LETTER_PATTERN = r"\p{L}"


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds of them and holding out the rest for evaluation."""
    documents = read_corpus(spark, data_dir)
    held_out = assign_fold(3) == 1
    prediction = identify_language(fit_language_models(documents.where(~held_out)))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")


def filter_known_languages(
    documents: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score`` for a language in the table's own ``lang`` column.

    If there are no labelled rows to train on, only texts without letters are dropped.
    """
    automata = fit_language_models(documents)
    if not automata:
        return documents.where(F.expr(VALID_TEXT).rlike(_LETTER_PATTERN))
    is_known = F.exists(
        F.array(identify_language(automata)),
        lambda pred: (pred.lang_pred != UNDETERMINED) & (pred.score >= min_score),
    )
    return documents.where(is_known)


def fit_language_models(
    labelled: DataFrame, sample_chars: int = SAMPLE_CHARS, seed: int = 0
) -> Automata:
    """Build one suffix automaton per ``lang`` on the executors, each from at most ``sample_chars`` of sampled text.

    Rows with no letters, or with a null or undetermined ``lang``, are ignored.
    """
    examples = labelled.selectExpr("doc_id", "text", "string(lang) AS lang")
    valid_examples = examples.where(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(_LETTER_PATTERN)
    )

    def fit_automaton(sample: pa.Table) -> pa.Table:
        symbols, _ = to_symbols(sample["text"].unique().sort())
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "edges": [build_automaton(symbols.tobytes()).tobytes()],
            }
        )

    samples = sample_training_documents(
        valid_examples, sample_chars, seed, group="lang"
    ).groupBy("lang")
    model_rows = samples.applyInArrow(
        fit_automaton, "lang string, edges binary"
    ).collect()
    return {
        lang: np.frombuffer(edges, np.int32).reshape(-1, 3)
        for lang, edges in sorted(model_rows)
    }


def identify_language(automata: Automata) -> Column:
    """Return a ``struct<lang_pred, score>`` prediction for each row. Reads only ``text`` and requires no shuffle.

    The score is the best language's likelihood, normalised over all languages and a raw-byte baseline.
    Ties are broken by language name. Texts that are null or have no letters are undetermined with score 0, as are
    all texts if ``automata`` is empty.
    """
    labels = np.array([*automata, UNDETERMINED], object)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(automata))
        scores = np.zeros(len(texts))
        for batch in iter_text_slices(texts, _PARSE_BATCH_BYTES) if automata else ():
            code_lengths = _compute_code_lengths(texts[batch], automata)
            likelihoods = np.exp2(code_lengths.min(axis=0) - code_lengths)
            label_indices[batch] = code_lengths[:-1].argmin(axis=0)
            scores[batch] = likelihoods[:-1].max(axis=0) / likelihoods.sum(axis=0)
        has_no_letters = ~pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        label_indices[has_no_letters], scores[has_no_letters] = len(automata), 0
        return pa.StructArray.from_arrays(
            [pa.array(labels[label_indices], texts.type), scores],
            ["lang_pred", "score"],
        )

    return predict_language(F.expr(VALID_TEXT))


def to_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts for parsing, returning the concatenated bytes and each text's offsets.

    Texts are lowercased and padded with spaces, and each run of ASCII non-letters is collapsed to a single space.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    symbols = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_SYMBOL.tobytes()), np.uint8
    )
    is_repeated_space = (symbols == _SPACE) & (np.roll(symbols, 1) == _SPACE)
    is_repeated_space[offsets[:-1]] = False
    return symbols[~is_repeated_space], offsets - np.searchsorted(
        np.flatnonzero(is_repeated_space), offsets
    )


def _compute_code_lengths(texts: pa.Array, automata: Automata) -> np.ndarray:
    """Return each text's code length in bits, with one row per language and a final row for the raw-byte baseline."""
    symbols, offsets = to_symbols(texts)
    passages = Passages.of(symbols, offsets)
    # Each phrase is encoded as an automaton state plus a one-byte length.
    code_lengths = [
        count_phrases(edges, passages) * (np.log2(edges[:, 2].max()) + 8)
        for edges in automata.values()
    ]
    return np.array([*code_lengths, 8.0 * np.diff(offsets)])
