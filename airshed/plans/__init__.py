"""Air-quality domain logic, implemented as DataFrame transformations."""
