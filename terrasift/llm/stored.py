"""Intermediate tables in the shared checkpoint folder: they cut lineage and outlive lost executors."""

from terrasift.plans.stored import new_folder, shared_folder, stored

__all__ = ["new_folder", "shared_folder", "stored"]
