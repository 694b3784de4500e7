"""Render a heatmap and save it as a PNG file, without a plotting library."""

import struct
import zlib

import numpy as np

from thermatlas.sources.files import publish

WIDTH, HEIGHT = 1000, 500
MAP_WIDTH, MAP_HEIGHT = 840, 420
MAP_LEFT, MAP_TOP = 30, 55
MARKER_RADIUS = 6

# Nine evenly spaced colors from the viridis colormap; intermediate colors are interpolated.
VIRIDIS = (
    "440154",
    "472d7b",
    "3b528b",
    "2c728e",
    "21918c",
    "28ae80",
    "5ec962",
    "addc30",
    "fde725",
)
INK, LAND, PAPER = 0, 235, 255

# A 3x5 bitmap font. Each octal digit encodes one row of a glyph, from top to bottom.
_GLYPHS = dict(glyph.split(":") for glyph in """
    A:25755 B:65656 C:34443 D:65556 E:74647 F:74644 G:34553 H:55755 I:72227 J:11152 K:55655 L:44447 M:57755
    N:65555 O:25552 P:65644 Q:25563 R:65655 S:34216 T:72222 U:55557 V:55552 W:55775 X:55255 Y:55222 Z:71247
    0:75557 1:26227 2:71747 3:71317 4:55711 5:74717 6:74757 7:71122 8:75757 9:75717 -:00700 +:02720 .:00002
    """.split())


def to_rgb(normalized_values: np.ndarray) -> np.ndarray:
    """Map values in [0, 1] to viridis RGB colors."""
    palette = np.array([list(bytes.fromhex(hex_color)) for hex_color in VIRIDIS])
    stops = np.linspace(0, 1, len(palette))
    return (
        np.stack(
            [np.interp(normalized_values, stops, channel) for channel in palette.T],
            axis=-1,
        )
        .round()
        .astype(np.uint8)
    )


def _draw_text(canvas: np.ndarray, text: str, top: int, left: int, scale: int) -> None:
    glyphs = [_GLYPHS.get(char, "00000") for char in text.upper()]
    bitmap = [
        [int(glyph[row]) & bit for glyph in glyphs for bit in (4, 2, 1, 0)]
        for row in range(5)
    ]
    mask = np.kron(bitmap, np.ones((scale, scale)))[:, : WIDTH - left] > 0
    canvas[top : top + mask.shape[0], left : left + mask.shape[1]][mask] = INK


def _draw_frame(canvas: np.ndarray, left: int, width: int) -> np.ndarray:
    """Draw a frame with the same height as the map and return a view of its blank interior."""
    canvas[MAP_TOP - 1 : MAP_TOP + MAP_HEIGHT + 1, left - 1 : left + width + 1] = INK
    interior = canvas[MAP_TOP : MAP_TOP + MAP_HEIGHT, left : left + width]
    interior[:] = PAPER
    return interior


def _encode_png(canvas: np.ndarray, title: str) -> bytes:
    scanlines = np.insert(canvas.reshape(HEIGHT, -1), 0, 0, axis=1)
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", WIDTH, HEIGHT, 8, 2, 0, 0, 0),
        b"tEXt": b"Title\0" + title.encode("latin-1"),
        b"IDAT": zlib.compress(scanlines.tobytes()),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks.items()
    )


def save_heatmap(
    location: str,
    title: str,
    value_range: tuple[float, float],
    land: np.ndarray,
    coast: np.ndarray,
    rows: np.ndarray,
    cols: np.ndarray,
    normalized_values: np.ndarray,
) -> int:
    """Save a map with markers at the given map pixels, a title and a legend. Return the file size in bytes."""
    canvas = np.full((HEIGHT, WIDTH, 3), PAPER, np.uint8)
    map_area = _draw_frame(canvas, MAP_LEFT, MAP_WIDTH)
    map_area[land], map_area[coast] = LAND, INK

    # Draw markers from the edge inwards, so that overlapping pixels take the color of the nearest location.
    offsets = range(-MARKER_RADIUS, MARKER_RADIUS + 1)
    marker_pixels = [(dy**2 + dx**2, dy, dx) for dy in offsets for dx in offsets]
    colors = to_rgb(normalized_values)
    for squared_distance, dy, dx in sorted(marker_pixels, reverse=True):
        if squared_distance <= MARKER_RADIUS * (MARKER_RADIUS + 1):
            canvas[MAP_TOP + rows + dy, MAP_LEFT + cols + dx] = colors

    legend_left = MAP_LEFT + MAP_WIDTH + 20
    _draw_frame(canvas, legend_left, 20)[:] = to_rgb(np.linspace(1, 0, MAP_HEIGHT))[
        :, None
    ]
    for top, value in zip(
        np.linspace(MAP_TOP + MAP_HEIGHT - 10, MAP_TOP, 5), np.linspace(*value_range, 5)
    ):
        _draw_text(canvas, f"{value:.4g}", int(top), legend_left + 28, 2)
    _draw_text(canvas, title, 18, MAP_LEFT + (MAP_WIDTH - 16 * len(title)) // 2, 4)

    png = _encode_png(canvas, title)
    with publish(location) as stream:
        stream.write(png)
    return len(png)
