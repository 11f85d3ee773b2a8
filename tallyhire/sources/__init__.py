"""Reading raw exports, landing bronze tables, payload quarantine and gold publishing."""

from tallyhire.sources.raw import SOURCE_TABLES, Sources, read_source
from tallyhire.sources.workspace import new_run_dir, workspace_root

__all__ = ["SOURCE_TABLES", "Sources", "read_source", "new_run_dir", "workspace_root"]
