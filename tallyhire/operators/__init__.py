"""Generic warehouse operators over DataFrames: key conforming, event-log reduction,
currency conversion, drill-across, link following and data checks."""
