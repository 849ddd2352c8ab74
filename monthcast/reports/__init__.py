"""Reports on the feeds and published estimates for editors and data engineers."""
