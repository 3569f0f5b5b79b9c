"""Customer jobs built on the nightly CRM exports: current records, change history and identity resolution."""
