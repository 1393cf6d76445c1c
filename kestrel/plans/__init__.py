"""The analyses, one module per domain, plus reference SQL beside the queries it checks."""
