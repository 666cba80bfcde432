"""Multi-step plans that write the warehouse."""

from jobmart.plans.warehouse import StepFailed, Warehouse

__all__ = ["StepFailed", "Warehouse"]
