"""Where batches go: catalog tables (seasonal, snapshot, staging) and JDBC databases."""
from .tables import Namespace, TableStore, reopen_namespace, work_root

__all__ = ["Namespace", "TableStore", "reopen_namespace", "work_root"]
