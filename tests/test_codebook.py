"""Test that dictionary encoding is lossless regardless of which labels are in the codebook."""

import pytest

from tests.support.rows import bag, make_df
from tillhouse.operators import codebook

LABELS = [("a", 1)] * 5 + [
    ("a", None),
    ("", 1),
    (None, 1),
    (None, None),
    ("x" * 300, 1),
]


@pytest.mark.parametrize(
    ("share", "most", "codes"), [(0.0, 9, 0), (1.0, 2, 2), (1.0, 9, 5)]
)
def test_round_trip_preserves_rare_long_and_null_labels(
    spark, monkeypatch, share, most, codes
):
    monkeypatch.setattr(codebook, "SAMPLE_SHARE", share)
    monkeypatch.setattr(codebook, "MAX_CODES", most)
    rows = [(i // 2, *labels) for i, labels in enumerate(LABELS)]
    input_df = make_df(spark, "id int, kind string, size int", rows)

    label_codebook = codebook.build_codebook(input_df, ["kind", "size"])
    decoded_df = label_codebook.decode(label_codebook.encode(input_df).repartition(3))

    assert (
        0 if label_codebook.entries is None else label_codebook.entries.count()
    ) == codes
    assert decoded_df.dtypes == input_df.dtypes
    assert bag(decoded_df) == bag(input_df)
