"""DataFrame transformations that do not depend on input paths or the system clock."""
