from __future__ import annotations

import pytest

from tests.llm.corpus import edge_case_documents
from tests.support import read_rows


@pytest.fixture(params=["awkward", "sample"])
def corpus(request, sample) -> list[tuple]:
    """Return `documents` rows, parametrized over the synthetic edge cases and the sample table."""
    if request.param == "awkward":
        return edge_case_documents()
    return [tuple(row.values()) for row in read_rows(sample, "documents")]
