import pytest


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the directory of a 1,000-document sample corpus."""
    return str(data_root / "sf0.01")
