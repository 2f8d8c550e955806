"""Orders and payments: matching, customer views and sales reports."""
