"""Jobs with side effects: staging windows, landing batches and the window lifecycle."""
