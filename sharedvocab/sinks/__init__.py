"""Writers for ranked results."""
