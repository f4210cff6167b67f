"""Reading inputs and writing results."""

from ledgerml.sources.files import read_csv, read_tsv, write_csv, write_json, write_table
from ledgerml.sources.models import load_model, save_model
from ledgerml.sources.tables import read_table

__all__ = ["read_csv", "read_tsv", "write_csv", "write_json", "write_table",
           "load_model", "save_model", "read_table"]
