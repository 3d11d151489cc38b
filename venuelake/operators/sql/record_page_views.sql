__PAGE_VIEWS__
