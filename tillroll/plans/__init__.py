"""Named queries over a folder of input tables, and the whole report jobs."""
