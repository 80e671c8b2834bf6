"""Report definitions as DataFrame plans. Writing the output is handled by `closebook.jobs`."""
