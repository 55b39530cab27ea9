"""Customer support plans: inboxes, threads, root causes and the support tool's log."""
