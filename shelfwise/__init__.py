"""shelfwise: retail sales and inventory analytics as Spark DataFrame jobs.

The package turns the raw tables of an apparel chain (org tree, catalogue, POS lines,
stock ledger and snapshots, shipments, reorders, planning-model outputs, targets, rules,
weather and an operations log) into the marts and reports a merchandising team runs daily:
clean facts, stock positions, sales windows, targets and attainment, size availability,
sell-through and pace, replenishment and transfer orders, plan evaluation, turnover
features and data-quality monitors.

Every job is a function from DataFrames (or a table catalogue) to a DataFrame, so each
query is one Catalyst plan that Spark optimises, partitions and runs end to end.
"""

from shelfwise.config import Settings
from shelfwise.sources.tables import RetailTables

__all__ = ["RetailTables", "Settings"]
