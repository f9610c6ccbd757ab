"""Orders: placement, maintenance of totals and tracking."""
