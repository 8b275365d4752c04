import numpy as np
import pytest

KIND = "doc_id long, text string, lang string, n_shingles long, part string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text); the other columns clash with names that operators use."""

    def build(rows):
        return spark.createDataFrame([(i, t, None, -1, "x") for i, t in rows], KIND)

    return build


def words(rng: np.random.Generator, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{k}é" if k % 7 == 0 else f"w{k}" for k in rng.integers(0, vocabulary, n)]


@pytest.fixture(scope="session")
def odd_rows():
    """Texts with copies, edits, shared passages, and null, empty, blank and very long ones."""
    rng = np.random.default_rng(3)
    base = words(rng, 300)
    passage = " ".join(words(rng, 40))
    rows = [None, "", " \n\t ", "one", "One", "a b c d", "a b c d", "x" * 400, "ab " * 3000]
    for _ in range(25):  # near copies: a few words differ
        copy = list(base)
        for k in rng.integers(0, len(copy), rng.integers(0, 12)):
            copy[k] = "changed"
        rows.append(" ".join(copy))
    rows += [" ".join(base)] * 4
    rows += [" ".join(words(rng, 60)) + "\n" + passage + "\n" + " ".join(words(rng, 30)) for _ in range(25)]
    rows += [" ".join(words(rng, 20000)), passage, passage + " end"]
    return [(3 * i + 1, t) for i, t in enumerate(rows)]
