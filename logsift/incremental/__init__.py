"""Jobs that process newly landed log files once each, with a ledger."""
