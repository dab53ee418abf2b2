"""Rows that the text scores send between tasks."""

import numpy as np
import pyarrow as pa

from reconcilia.llm.context_mixing import EVENT, _columns, _dealt


def test_dealt_rows_come_back_whole_and_take_little_room():
    # Made-up contexts: few are frequent, most are rare, as in running text.
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    packed = words[np.minimum(rng.zipf(1.3, 100_000), 5000) - 1]
    rows = [packed, (packed % np.uint64(999)).astype(np.uint16), np.sort(rng.integers(0, 300, len(packed))).astype(np.uint16)]
    part = packed % np.uint64(7)
    dealt = dict(_dealt(part, rows))
    assert sum(map(len, dealt.values())) < 6 * len(packed)
    for one, payload in dealt.items():
        found, ends = _columns(pa.chunked_array([pa.array([payload], pa.binary())]), EVENT)
        assert list(ends) == [np.count_nonzero(part == one)]
        assert sorted(zip(*found)) == sorted(zip(*(x[part == one] for x in rows)))
