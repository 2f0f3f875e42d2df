"""Binary token id files with random access to individual tokens."""

from lexitally.llm.token_files.dataset import TokenDataset, write_token_dataset
from lexitally.llm.token_files.file_format import TokenFile

__all__ = ["TokenDataset", "TokenFile", "write_token_dataset"]
