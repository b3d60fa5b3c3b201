"""Jobs: compose sources, operators and warehouse writes into runnable units."""
