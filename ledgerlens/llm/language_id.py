"""Language identification by compression.

Text of a language compresses best after text of the same language. For every
language a raw-content Zstandard dictionary is cut from labelled documents; a
text is encoded with each, and the dictionary that gives the fewest bytes names
its language. A narrow margin to the runner-up means the text is no clear case:
it is rejected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Bounds of what is learned: languages, the most frequent ones, and documents per language. A language's documents
# are taken whole until they have this many characters together.
LANGUAGES = 64
SAMPLE_DOCUMENTS = 128
SAMPLE_CHARACTERS = 262_144
# Below this share of bytes between winner and runner-up a closer look decides; a text still no clearer is rejected.
NARROW_MARGIN = 0.002
# Longer texts are encoded in pieces: once a text has enough of its own to refer to, a dictionary saves nothing more.
PIECE_BYTES = 16_384

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Raw dictionary content by language, in order of the names."""

    dictionaries: dict[str, bytes]

    def compressors(self, strategy: int = zstandard.STRATEGY_LAZY) -> list[tuple[str, zstandard.ZstdCompressor]]:
        parameters = zstandard.ZstdCompressionParameters.from_level(
            3, strategy=strategy, min_match=3, write_content_size=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        out = []
        for lang, content in self.dictionaries.items():
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(compression_params=parameters)
            out.append((lang, zstandard.ZstdCompressor(dict_data=d, compression_params=parameters)))
        return out


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS,
                    languages: int = LANGUAGES) -> LanguageModel:
    """Make one dictionary per language from a bounded sample of labelled rows.

    Only the ``languages`` with the most rows are learned (ties: by name), so
    stray labels neither swell the model nor slow down predictions. The sample
    holds up to ``documents`` rows of each with the smallest hashes of their
    ids, so it does not depend on how rows are stored. Texts are taken whole;
    no further one is added once they have ``characters`` together. Rows without
    a language or without a letter teach nothing.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                           F.xxhash64(F.col(id_col), F.lit("sample")).alias("pick"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    frequent = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).select("lang")
    smallest = Window.partitionBy("lang").orderBy("pick", "text")
    sample = (rows.join(F.broadcast(frequent), "lang").withColumn("n", F.row_number().over(smallest))
              .filter(F.col("n") <= documents))
    before = F.sum(F.length("text")).over(Window.partitionBy("lang").orderBy("n")) - F.length("text")
    sample = sample.withColumn("before", before).filter(F.col("before") < characters)
    texts: dict[str, list[str]] = {}
    for lang, text in sample.orderBy("lang", "n").select("lang", "text").collect():
        texts.setdefault(lang, []).append(text)
    # Lengths are not evened out: a thousand characters of the right language beat a full dictionary of another,
    # while a rare label put on texts of a common language must not draw level with it.
    return LanguageModel({lang: "\n".join(parts).lower().encode() for lang, parts in texts.items()})


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      columns: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to ``columns`` (default: all) of ``docs``.

    ``lang_pred`` is a learned language, or ``und`` for a text that is null or
    has no letter. ``score`` (0 to 1) rises with the margin: 0.5 is a tie.
    ``accepted`` is false for ``und`` and for narrow margins. Ties go to the
    language that comes first by name. Columns of ``docs`` that carry one of
    the three names are replaced. With nothing learned every text is ``und``.
    """
    kept = [c for c in (columns or docs.columns) if c.lower() not in ("lang_pred", "score", "accepted")]
    dictionaries = docs.sparkSession.sparkContext.broadcast(model.dictionaries)

    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(dictionaries.value)
        compressors, thorough = model.compressors(), model.compressors(zstandard.STRATEGY_BTULTRA2)

        def sizes_of(pieces: list[bytes], by: list) -> dict[str, int]:
            return {lang: sum(len(c.compress(piece)) for piece in pieces) for lang, c in by}

        def ranked(sizes: dict[str, int]) -> tuple[str, float]:
            (best, lang), *others = sorted((n, lang) for lang, n in sizes.items())
            return lang, (others[0][0] - best) / best if others else 1.0

        for batch in texts:
            rows = []
            for text in batch:
                if text is None or not compressors or not (text[:1].isalpha() or any(map(str.isalpha, text))):
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                raw = text.lower().encode("utf-8", "replace")
                step = -(-len(raw) // -(-len(raw) // PIECE_BYTES))  # equal pieces, none of them a mere rest
                pieces = [raw[at:at + step] for at in range(0, len(raw), step)]
                sizes = sizes_of(pieces, compressors)
                lang, margin = ranked(sizes)
                if margin <= NARROW_MARGIN:
                    closer = sizes_of(pieces, thorough)
                    lang, margin = ranked({k: n + closer[k] for k, n in sizes.items()})
                rows.append((lang, 1 / (1 + math.exp(-100 * margin)), margin > NARROW_MARGIN))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    found = F.pandas_udf(classify, "lang_pred STRING, score DOUBLE, accepted BOOLEAN")
    return docs.select(*[F.col(f"`{c}`") for c in kept], found(F.col(text_col)).alias("_found")).select(
        *[F.col(f"`{c}`") for c in kept], "_found.*")
