"""Where the sample tables are: folders under TEST_DATA_DIR."""

import os


def data_dir(scale: str) -> str:
    """A sample folder (``sf0.001``, ``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
