import pytest
import xxhash
from pyspark.sql import functions as F

from quotemill.llm.fingerprints import MinHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_words,
    tokenize,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan, to_pandas


def spark_xxhash64(*parts: bytes) -> int:
    """Reproduce Spark's ``xxhash64``, which seeds each value's hash with the previous hash."""
    hash_value = 42
    for part in parts:
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return hash_value


def brute_force_minhash(minhash: MinHash, text: str | None) -> str:
    words = [word.encode() for word in tokenize((text or "").lower())]
    min_hashes = {}
    for start in range(max(len(words) - minhash.shingle_words + 1, 1)):
        hash_value = spark_xxhash64(*words[start : start + minhash.shingle_words])
        bin_id = (hash_value ^ 1 << 63) * minhash.bins >> 64
        min_hashes[bin_id] = min(hash_value, min_hashes.get(bin_id, hash_value))
    packed = 0
    for target_bin in range(minhash.bins):
        hash_value = next(
            min_hashes[bin_id]
            for bin_id in (target_bin, *minhash.donors(target_bin))
            if bin_id in min_hashes
        )
        rehashed = spark_xxhash64(
            hash_value.to_bytes(8, "little"), target_bin.to_bytes(4, "little")
        )
        packed = packed << minhash.bits | rehashed % 2**minhash.bits
    return f"{packed:0{minhash.bins * minhash.bits // 4}x}"


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(shingle_words=2, bins=32, bits=1)]
)
def test_fingerprints_match_brute_force(spark, minhash):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        *(generate_words(size, size) for size in (4, 5, 6, 40, 400, 50_000)),
    ]
    rows = [
        *make_document_rows(texts),
        *make_document_rows(texts)[3:4],
        {"doc_id": None, "text": "no id"},
    ]
    result_df = minhash.add_to(documents(spark, rows, "fingerprint")).select(
        "doc_id", "fingerprint"
    )
    assert_rows_equal(
        result_df,
        [(row["doc_id"], brute_force_minhash(minhash, row["text"])) for row in rows],
    )


@pytest.mark.parametrize("bits", [1, 4])
def test_similarity_estimates_are_unbiased_for_sparse_and_dense_bins(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    rows = []
    for size, shift in [(12, 0), (12, 4), (12, 12), (600, 100), (600, 300)]:
        for trial in range(150):
            words = [f"w{trial}-{i}" for i in range(size + shift)]
            left = " ".join(words[:size])
            right = " ".join(words[shift:])
            rows.append(
                {"one": left, "other": right, "exact": (size - shift) / (size + shift)}
            )
    fingerprints = (
        minhash.fingerprint(F.col(col_name)) for col_name in ("one", "other")
    )
    pairs_df = make_df(spark, "one STRING, other STRING, exact DOUBLE", rows)
    result_pdf = to_pandas(
        pairs_df.select("exact", minhash.similarity(*fingerprints).alias("estimate"))
    )
    assert result_pdf.estimate.between(0, 1).all()
    assert (result_pdf[result_pdf.exact == 1].estimate == 1).all()
    for exact, mean in result_pdf.groupby("exact").estimate.mean().items():
        assert mean == pytest.approx(exact, abs=0.025 if exact else 0.05)


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark, small_data):
    plan = get_physical_plan(
        MinHash().add_to(spark.read.parquet(f"{small_data}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_empty_input(spark):
    assert MinHash().add_to(documents(spark, [])).collect() == []
