import pytest


@pytest.fixture(scope="session")
def sample_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")
