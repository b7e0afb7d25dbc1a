"""Writers of delivered reports."""
