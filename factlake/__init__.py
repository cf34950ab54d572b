"""Company fundamentals on Spark: from raw filing documents to tested marts for screening."""

from factlake.errors import FactlakeError
from factlake.session import create_session
from factlake.sources.tables import InputTables
from factlake.sources.warehouse import Table, Warehouse

__all__ = ["FactlakeError", "InputTables", "Table", "Warehouse", "create_session"]
__version__ = "0.1.0"
