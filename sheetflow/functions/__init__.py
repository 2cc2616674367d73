"""Column expressions: scoring, seeded draws, text and cell parsing. All run JVM-side."""
from sheetflow.functions.scoring import POINTS_BY_PLACE, place_points
from sheetflow.functions.text import ascii_lower, derive_email, normalized_title, valid_table_name

__all__ = [
    "POINTS_BY_PLACE", "place_points",
    
    "derive_email", "ascii_lower", "normalized_title", "valid_table_name",
    
]
