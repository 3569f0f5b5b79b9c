from __future__ import annotations

import mmap
import platform
from pathlib import Path

import numpy as np
import pytest

from txlake.llm.task_memory import releasing_memory


def get_rss_megabytes() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE / 2**20


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Only glibc's heap is trimmed"
)
def test_task_releases_freed_memory_from_fragmented_heap():
    retained_blocks = []

    @releasing_memory
    def task(sizes):
        blocks = [np.ones(size, np.uint8) for size in sizes]
        retained_blocks.extend(blocks[::-50])
        yield get_rss_megabytes()

    [rss_during_task] = task(iter([1 << 16] * 1_600))
    assert rss_during_task - get_rss_megabytes() > 80
