"""Orderloom turns messy order feeds into trusted tables and retention reports with Spark."""

from orderloom.settings import ModelRules, TokenPrices, UsagePlan

__all__ = ["ModelRules", "TokenPrices", "UsagePlan"]
__version__ = "0.1.0"
