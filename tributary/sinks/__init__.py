"""Writers for topic folders, side outputs and dimension tables."""
