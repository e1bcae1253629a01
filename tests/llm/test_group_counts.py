"""Group counts survive storage at either width."""

import numpy as np
import pyarrow as pa
import pytest

from shoppulse.llm.jaccard import packed_counts, stored_counts


@pytest.mark.parametrize("counts", [[0, 1, 255, 4], [0, 1, 256, 65535], [0] * 256])
def test_counts_round_trip(counts):
    packed = packed_counts(np.array(counts, np.uint16))
    assert stored_counts(pa.array([packed]))[0].tolist() == counts
    assert len(packed) == 1 + len(counts) * (2 if max(counts) > 255 else 1)
