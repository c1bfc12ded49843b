"""Small chart-ready tables computed without sampling. Rendering is left to a plotting library."""
