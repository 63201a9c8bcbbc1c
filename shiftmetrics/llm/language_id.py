"""Language identification by compression.

For each language a raw-content dictionary is cut from a bounded sample of
labelled texts. A text is compressed piece by piece with each dictionary, and
the language whose dictionary gives the fewest bytes wins: shared words and
letter sequences become references instead of literals. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents per language that fill a dictionary, each with an equal share of it.
SAMPLE_DOCS = 200
DICTIONARY_BYTES = 96 << 10
# Bytes compressed at a time: long texts would otherwise become their own dictionary.
PIECE_BYTES = 2048
# Lower levels miss the short matches that tell related languages apart.
LEVEL = 6
# Relative lead over the runner-up below which a prediction counts as uncertain.
MIN_MARGIN = 0.02

RESULT = "lang_pred string, score double, confident boolean"


def language_dictionaries(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS,
                          size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One dictionary per language of ``labelled(doc_id, text, lang)``.

    Each is built from about ``sample_docs`` documents picked by a hash of their
    id. Every one gives a passage from a hashed place in its whole text. Rows without text or
    language are ignored.
    """
    rows = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_docs / n))])
    passage = {lang: -(-size // min(n, sample_docs)) for lang, n in counts.items()}
    width = F.element_at(F.create_map(*[F.lit(x) for item in passage.items() for x in item]), F.col("lang"))
    start = F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.length("text") - width, F.lit(0)) + 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < F.element_at(share, F.col("lang"))).select(
        "lang", F.col("text").substr(start.cast("int") + 1, width).alias("text"), draw.alias("draw"), "doc_id")
    parts: dict[str, list[bytes]] = {lang: [] for lang in counts}
    for r in sample.orderBy("lang", "draw", "doc_id", "text").collect():
        parts[r["lang"]].append(r["text"].lower().encode()[:passage[r["lang"]]])
    return {lang: b"\n".join(texts) for lang, texts in sorted(parts.items()) if texts}


def identified(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Predict the language of each whole text of ``docs(doc_id, text)``.

    ``score`` is the lead of the winner over the runner-up as a share of the
    runner-up's size, from 0 to 1; ``confident`` is false for narrow leads.
    Texts that are null or hold no letter are ``und`` with score 0, as is every
    text if no language was learned. With one language the score is 1. Ties go
    to the first language by name.
    """
    names = list(dictionaries)

    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(
                dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False))
        for texts in batches:
            sizes = np.zeros((len(texts), len(names)))
            for i, text in enumerate(texts):
                data = text.lower().encode()
                pieces = [data[k:k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
                for j, coder in enumerate(coders):
                    sizes[i, j] = sum(len(coder.compress(p)) for p in pieces)
            best = sizes.argmin(axis=1)
            ranked = np.sort(sizes, axis=1)
            lead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(names) > 1 else np.ones(len(texts))
            yield pd.DataFrame({"lang_pred": [names[b] for b in best], "score": lead, "confident": lead >= MIN_MARGIN})

    und = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("confident"))
    if not names:
        return docs.select("doc_id", und.alias("x")).select("doc_id", "x.*")
    judged = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (judged.select("doc_id", F.col("text").rlike(r"\p{L}").alias("letters"), predict("text").alias("x"))
            .select("doc_id", F.when(F.col("letters"), F.col("x")).otherwise(und).alias("x")).select("doc_id", "x.*"))
