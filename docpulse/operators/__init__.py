"""The analytics, as DataFrame-to-DataFrame functions grouped by subject."""
