"""Warehouse models as pure DataFrame transformations: staging, dimensions, facts and marts."""
