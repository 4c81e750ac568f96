"""Generic DataFrame operators. Column roles are arguments, so each operator
serves any table with the same shape, not only the tables of one study."""
