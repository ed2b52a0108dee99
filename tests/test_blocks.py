"""Block-wise products: equal to the whole product, and restarted after stops."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessel.operators.blocks import BlockStore, jobs, multiply_by_block
from tessel.operators.matrix import multiply

ENTRY = "i bigint, j bigint, v double"


@pytest.fixture(scope="module")
def factors(spark):
    rng = np.random.default_rng(5)
    m = [(int(i), int(j), float(v)) for i, j, v in zip(rng.integers(-25, 60, 400), rng.integers(0, 12, 400), rng.integers(-3, 4, 400))]
    n = [(int(i), int(j), float(v)) for i, j, v in zip(rng.integers(0, 12, 60), rng.integers(0, 9, 60), rng.integers(-3, 4, 60))]
    m += [(None, 3, 1.0), (None, 4, None), (7, None, 2.0), (7, 3, None)]
    return spark.createDataFrame(m, ENTRY), spark.createDataFrame(n + [(3, None, 2.0), (None, 1, 1.0)], ENTRY)


def whole(factors, rows):
    cells = multiply(*factors).collect()
    return sorted(((None if c.i is None else c.i // rows, *c) for c in cells), key=repr)


def found(df):
    assert df.columns == ["block", "i", "j", "v"]
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("pairs", [300, 1 << 40])
def test_all_blocks_together_are_the_product(factors, scratch, pairs):
    assert found(multiply_by_block(*factors, f"{scratch}/p", rows=20, job_pairs=pairs)) == whole(factors, 20)


@pytest.mark.parametrize("inside", [True, False])
def test_a_stopped_run_goes_on_with_unfinished_blocks(factors, scratch, monkeypatch, inside):
    real, written = BlockStore.write, []

    def write(self, cells, blocks):
        written.append(blocks)
        if len(written) == 3:
            if inside:  # stopped after some of a block's cells were written
                cells.where("j % 2 = 0").write.partitionBy("block").parquet(f"{self.root}/data/attempt=cut")
            raise KeyboardInterrupt
        real(self, cells, blocks)

    monkeypatch.setattr(BlockStore, "write", write)
    with pytest.raises(KeyboardInterrupt):
        multiply_by_block(*factors, scratch, rows=20, job_pairs=1)
    first = written[:2]
    written.clear()
    written.extend([None] * 10)
    assert found(multiply_by_block(*factors, scratch, rows=20, job_pairs=1)) == whole(factors, 20)
    again = written[10:]
    assert again and not [b for b in again if b in first]
    written.extend([None] * 10)
    before = len(written)
    multiply_by_block(*factors, scratch, rows=20, job_pairs=1)
    assert len(written) == before


def test_a_store_belongs_to_one_block_size(factors, scratch):
    multiply_by_block(*factors, scratch, rows=20)
    with pytest.raises(ValueError, match="another run"):
        multiply_by_block(*factors, scratch, rows=30)


def test_jobs_keep_to_the_limit_and_never_span_a_finished_block():
    pairs = [(5, 4), (None, 1), (-1, 3), (0, 3), (2, 50), (3, 1), (4, 1)]
    assert jobs(pairs, set(), 7) == [[None], [-1, 0], [2], [3, 4, 5]]
    assert jobs(pairs, {0, 4, None}, 100) == [[-1], [2, 3], [5]]


def test_nothing_to_multiply(factors, scratch):
    m, n = factors
    assert found(multiply_by_block(m.where(F.lit(False)), n, scratch)) == []
