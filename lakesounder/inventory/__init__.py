"""The inventory: persisted tables that are refreshed on every run and can be queried by name."""

from lakesounder.inventory.store import DEFAULT_DATABASE, Inventory, SavedTable, Step

__all__ = ["DEFAULT_DATABASE", "Inventory", "SavedTable", "Step"]
