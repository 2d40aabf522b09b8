"""Web archives (ISO 28500): writing pages as captures, reading records, and assembling them into transactions."""
